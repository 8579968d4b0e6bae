"""General column transforms used by the loads and reports."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_FORMAT = "yyyy-MM-dd"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
_PLAIN_NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$"
_ISO_TIMESTAMP = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def normalize_case(c: Column) -> Column:
    """Upper-case a code without trimming it."""
    return F.upper(c)


def text_flag(c: Column) -> Column:
    """True only for the text 'true' in any case; anything else, NULL too, is false."""
    return F.lower(c).eqNullSafe(F.lit("true"))


def int_flag(c: Column) -> Column:
    """Non-zero is true, zero false; NULL stays NULL."""
    return c != 0


def strict_date(c: Column, fmt: str = DATE_FORMAT) -> Column:
    """Text to date in one explicit format; text that does not parse fails the job."""
    return F.to_date(c, fmt)


def strict_timestamp(c: Column, fmt: str = TIMESTAMP_FORMAT) -> Column:
    """Text to a zone-less timestamp in one format; bad text fails the job."""
    return F.to_timestamp_ntz(c, F.lit(fmt))


def optional_date(c: Column, fmt: str = DATE_FORMAT) -> Column:
    """Blank or NULL gives NULL; anything else must be a valid date."""
    return F.to_date(F.nullif(c, F.lit("")), fmt)


def lenient_timestamp(c: Column) -> Column:
    """ISO 'yyyy-MM-dd HH:mm:ss' text to a timestamp; anything else gives NULL."""
    return F.when(c.rlike(_ISO_TIMESTAMP), c.try_cast("timestamp_ntz"))


def lenient_decimal(c: Column, precision: int = 18, scale: int = 2) -> Column:
    """Plain decimal text to a decimal rounded half away from zero; else NULL, as for text with an exponent."""
    return F.when(c.rlike(_PLAIN_NUMBER), c.try_cast(f"decimal({precision},{scale})"))


def lenient_whole_number(c: Column, typ: str, name: str) -> Column:
    """Whole-valued number text ('25.0' is 25) to an integer type.

    Text that is not a number gives NULL. A fractional value, or one outside
    the target type's range, fails the job: it is a real number that cannot
    be stored faithfully.
    """
    # Decided on the text: a decimal type would round a long fraction away.
    whole = F.regexp_extract(c, r"^\s*([+-]?\d*)\.?0*\s*$", 1)
    value = F.when(whole.isin("", "+", "-"), F.lit("0")).otherwise(whole).try_cast(typ)
    fraction = c.rlike(r"\.\d*[1-9]")
    return F.when(c.rlike(_PLAIN_NUMBER), F.when(fraction | value.isNull(), F.raise_error(
        F.concat(F.lit(f"{name}: not a whole {typ}: "), c))).otherwise(value))


def completed_years(start: Column, end: Column) -> Column:
    """Whole years elapsed from start to end, as an age is counted.

    A birthday on 29 February is reached on 1 March in other years. When end
    precedes start the result is the negative of the years from end to start.
    """
    def forward(a: Column, b: Column) -> Column:
        md_a = F.month(a) * 100 + F.dayofmonth(a)
        md_b = F.month(b) * 100 + F.dayofmonth(b)
        return F.year(b) - F.year(a) - F.when(md_b < md_a, 1).otherwise(0)

    return F.when(end >= start, forward(start, end)).otherwise(-forward(end, start)) \
        .cast("smallint")


def hour_of_day(c: Column) -> Column:
    return F.hour(c).cast("smallint")


def date_literal(d: _dt.date | str | None) -> Column:
    """A date parameter as a literal column; None means today."""
    if d is None:
        return F.current_date()
    return F.lit(d if isinstance(d, _dt.date) else _dt.date.fromisoformat(d))


def timestamp_literal(t: _dt.datetime | str | None) -> Column:
    """A load-time parameter as a zone-less timestamp; None means now."""
    if t is None:
        return F.localtimestamp()
    if isinstance(t, str):
        t = _dt.datetime.fromisoformat(t)
    return F.lit(t.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def half_up_ratio(numerator: Column, denominator: Column, places: int = 2) -> Column:
    """numerator / denominator rounded half away from zero, computed exactly.

    ``numerator * 10**places`` must be a whole number (a count, or a decimal
    with at most ``places`` decimals). The quotient is then formed with exact
    integer arithmetic on decimal(38,0), so no intermediate rounding can push
    a value across a half-way point however many rows the inputs cover.
    NULL when either side is NULL or the denominator is 0.
    """
    x = (numerator * F.lit(10 ** places)).cast("decimal(38,0)")
    d = F.abs(denominator.cast("decimal(38,0)"))
    n = (F.abs(x) * 2 + d).cast("decimal(38,0)")
    m = (d * 2).cast("decimal(38,0)")
    q = ((n - n % m) / m).cast("decimal(38,0)")
    signed = F.when((x < 0) != (denominator < 0), -q).otherwise(q)
    out = (signed / F.lit(10 ** places)).cast(f"decimal(38,{places})")
    return F.when(d != 0, out)


def half_up_ratio_sql(numerator: str, denominator: str, places: int = 2) -> str:
    """The same exact rounding as SQL text, for the DuckDB statements of the reports."""
    x = f"CAST(({numerator}) * {10 ** places} AS HUGEINT)"
    d = f"CAST(({denominator}) AS HUGEINT)"
    return (
        f"CASE WHEN {d} = 0 THEN NULL ELSE CAST(CAST(sign({x}) * sign({d}) * "
        f"((2 * abs({x}) + abs({d})) // (2 * abs({d}))) AS DECIMAL(36,0)) "
        f"* {1 / 10 ** places:.{places}f} AS DECIMAL(38,{places})) END"
    )
