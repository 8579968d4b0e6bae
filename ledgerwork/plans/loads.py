"""Loads of raw extracts into typed, deduplicated warehouse tables.

Every load has the same shape: stage the extract (bind by name, cast to the
staging types), drop rows without a key, keep one whole row per key, derive
the typed and computed columns in one projection and stamp the load time.
Each is a pure DataFrame function; publishing is done by
``ledgerwork.plans.warehouse``. The ``*_SQL`` constants state the same loads
in DuckDB SQL over the raw extracts, for testing.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwork.functions import calendar as cal
from ledgerwork.functions import columns as C
from ledgerwork.functions import rules as R
from ledgerwork.operators.dedup import dedup_by_key, keep_first
from ledgerwork.plans import sqltext as S
from ledgerwork.sources import specs
from ledgerwork.sources.extracts import stage

DateLike = _dt.date | str | None
TimeLike = _dt.datetime | str | None


def dim_customers(raw: DataFrame, as_of: DateLike = None, at: TimeLike = None,
                  order_by: Sequence[str] = ()) -> DataFrame:
    """Customer dimension with age, credit score segment and salary segment."""
    return customers_from_staged(
        dedup_by_key(stage(raw, specs.CUSTOMERS), "customer_id", order_by), as_of, at)


def customers_from_staged(s: DataFrame, as_of: DateLike = None, at: TimeLike = None,
                          also: Sequence[str] = ()) -> DataFrame:
    """Typed customer columns of staged rows, and the columns ``also`` as they are."""
    birth = C.strict_date(F.col("birth_date"))
    return s.select(
        *also,
        "customer_id", "customer_code", "full_name", "gender",
        birth.alias("birth_date"), "email", "phone", "segment", "job_segment", "city",
        "province", C.strict_date(F.col("registration_date")).alias("registration_date"),
        "branch_id", C.text_flag(F.col("is_active")).alias("is_active"), "credit_score",
        "estimated_salary",
        C.completed_years(birth, C.date_literal(as_of)).alias("age"),
        R.credit_score_segment(F.col("credit_score")).alias("credit_score_segment"),
        R.salary_segment(F.col("estimated_salary")).alias("salary_segment"),
        C.timestamp_literal(at).alias("etl_loaded_at"),
    )


def dim_accounts(raw: DataFrame, as_of: DateLike = None, at: TimeLike = None,
                 order_by: Sequence[str] = ()) -> DataFrame:
    """Account dimension; text is taken literally (blanks stay blank)."""
    s = dedup_by_key(stage(raw, specs.ACCOUNTS), "account_id", order_by)
    opened = C.strict_date(F.col("open_date"))
    closed = C.optional_date(F.col("close_date"))
    return s.select(
        "account_id", "account_no", C.normalize_case(F.col("account_type")).alias("account_type"),
        "product_name", C.normalize_case(F.col("currency")).alias("currency"),
        opened.alias("open_date"), closed.alias("close_date"),
        C.normalize_case(F.col("status")).alias("status"), "interest_rate",
        "customer_id", "branch_id",
        C.completed_years(opened, F.coalesce(closed, C.date_literal(as_of)))
         .alias("account_age_years"),
        R.interest_segment(F.col("interest_rate")).alias("interest_segment"),
        C.timestamp_literal(at).alias("etl_loaded_at"),
    )


def dim_branches(raw: DataFrame, as_of: DateLike = None, at: TimeLike = None,
                 order_by: Sequence[str] = ()) -> DataFrame:
    """Branch dimension with branch age and the branch type's name."""
    s = dedup_by_key(stage(raw, specs.BRANCHES), "branch_id", order_by)
    opened = C.strict_date(F.col("open_date"))
    return s.select(
        "branch_id", "branch_code", "branch_name", "city", "province", "region",
        "branch_type", opened.alias("open_date"),
        C.text_flag(F.col("is_active")).alias("is_active"),
        C.completed_years(opened, C.date_literal(as_of)).alias("branch_age_years"),
        R.branch_type_name(F.col("branch_type")).alias("branch_type_name"),
        C.timestamp_literal(at).alias("etl_loaded_at"),
    )


def dim_channels(raw: DataFrame, at: TimeLike = None,
                 order_by: Sequence[str] = ()) -> DataFrame:
    """Channel dimension with upper-cased codes, a digital flag and a class."""
    s = dedup_by_key(stage(raw, specs.CHANNELS), "channel_id", order_by)
    digital = C.text_flag(F.col("is_digital"))
    category = C.normalize_case(F.col("channel_category"))
    return s.select(
        "channel_id", C.normalize_case(F.col("channel_code")).alias("channel_code"),
        "channel_name", category.alias("channel_category"), digital.alias("is_digital"),
        "description", R.channel_classification(digital, category).alias("channel_classification"),
        C.timestamp_literal(at).alias("etl_loaded_at"),
    )


def holiday_dates(raw_holidays: DataFrame) -> DataFrame:
    """Distinct parsed holiday dates; NULLs ignored, names not needed."""
    s = stage(raw_holidays, specs.HOLIDAYS)
    return (s.select(C.strict_date(F.col("holiday_date")).alias("holiday_date"))
             .where(F.col("holiday_date").isNotNull())
             .distinct())


def build_calendar(spark: SparkSession, holidays: DataFrame | None,
                   start: DateLike = "2023-01-01", end: DateLike = "2025-12-31") -> DataFrame:
    """One row per date from start to end inclusive, with ISO parts and flags.

    ``holidays`` holds parsed dates in a ``holiday_date`` column. The day
    range is generated on the executors with ``spark.range``; the row count is
    end - start + 1, empty when end precedes start.
    """
    start_d = _dt.date.fromisoformat(start) if isinstance(start, str) else start
    end_d = _dt.date.fromisoformat(end) if isinstance(end, str) else end
    n = max((end_d - start_d).days + 1, 0)
    days = spark.range(0, n).select(
        F.date_add(F.lit(start_d), F.col("id").cast("int")).alias("full_date"))
    if holidays is not None:
        marks = (holidays.select(F.col("holiday_date").alias("full_date"))
                 .where(F.col("full_date").between(F.lit(start_d), F.lit(end_d)))
                 .distinct().withColumn("is_holiday", F.lit(True)))
        # The calendar side has a proven bound of n rows; the holiday side,
        # already restricted to the range, has at most n distinct dates.
        days = days.join(F.broadcast(marks), "full_date", "left")
    else:
        days = days.withColumn("is_holiday", F.lit(None).cast("boolean"))
    d = F.col("full_date")
    dow = cal.iso_weekday(d)
    return days.select(
        cal.date_id(d).alias("date_id"), d.alias("full_date"),
        F.year(d).alias("year"), F.quarter(d).alias("quarter"), F.month(d).alias("month"),
        cal.month_name(F.month(d)).alias("month_name"),
        F.weekofyear(d).alias("week_of_year"), F.dayofmonth(d).alias("day_of_month"),
        dow.alias("day_of_week"), cal.day_name(dow).alias("day_name"),
        (dow >= 6).alias("is_weekend"),
        F.coalesce(F.col("is_holiday"), F.lit(False)).alias("is_holiday"),
    )


def dim_date(spark: SparkSession, raw_holidays: DataFrame, start: DateLike = "2023-01-01",
             end: DateLike = "2025-12-31", at: TimeLike = None) -> DataFrame:
    """The typed date dimension for a range, holidays taken from the extract."""
    c = build_calendar(spark, holiday_dates(raw_holidays), start, end)
    small = ["year", "quarter", "month", "week_of_year", "day_of_month", "day_of_week"]
    return c.select(
        *[F.col(x).cast("smallint").alias(x) if x in small else F.col(x) for x in c.columns],
        C.timestamp_literal(at).alias("etl_loaded_at"),
    )


def fact_transactions(raw: DataFrame, at: TimeLike = None,
                      order_by: Sequence[str] = ()) -> DataFrame:
    """Transaction fact with hour, high-value and balance-consistency flags.

    Dates and times are parsed independently and strictly. No foreign key is
    checked, so orphan facts load and drop out of reports that join on them.
    """
    s = dedup_by_key(stage(raw, specs.TRANSACTIONS), "transaction_id", order_by)
    return fact_from_staged(s, at)


def fact_from_staged(s: DataFrame, at: TimeLike = None) -> DataFrame:
    """The typed fact projection of staged, deduplicated transaction rows."""
    ts = C.strict_timestamp(F.col("transaction_at"))
    return s.select(
        "transaction_id", "transaction_code", "account_id", "customer_id", "branch_id",
        "channel_id", C.strict_date(F.col("transaction_date")).alias("transaction_date"),
        ts.alias("transaction_at"),
        C.normalize_case(F.col("transaction_type")).alias("transaction_type"),
        "amount", "balance_before", "balance_after",
        C.normalize_case(F.col("status")).alias("status"), "reference_no",
        C.hour_of_day(ts).alias("transaction_hour"),
        R.is_high_value(F.col("amount")).alias("is_high_value_trx"),
        R.is_balance_consistent(F.col("balance_before"), F.col("amount"),
                                F.col("balance_after")).alias("is_balance_consistent"),
        C.timestamp_literal(at).alias("etl_loaded_at"),
    )


def dim_fraud_labels(raw: DataFrame, at: TimeLike = None,
                     order_by: Sequence[str] = ()) -> DataFrame:
    """Fraud review labels with defaults and a risk level from the score."""
    s = dedup_by_key(stage(raw, specs.FRAUD_LABELS), "transaction_id", order_by)
    score = F.coalesce(F.nullif(F.col("fraud_score"), F.lit("")), F.lit("0.0000")) \
        .cast("decimal(5,4)")
    return s.select(
        "transaction_id", "transaction_code", C.text_flag(F.col("is_fraud")).alias("is_fraud"),
        F.upper(F.coalesce(F.nullif(F.col("fraud_type"), F.lit("")), F.lit("NOT FRAUD")))
         .alias("fraud_type"),
        score.alias("fraud_score"),
        C.strict_timestamp(F.col("flagged_at")).alias("flagged_at"),
        R.fraud_risk_level(score).alias("fraud_risk_level"),
        C.timestamp_literal(at).alias("etl_loaded_at"),
    )


def churn_clean(raw: DataFrame, at: TimeLike = None,
                order_by: Sequence[str] = ()) -> DataFrame:
    """Churn table: snake-case headers, 0/1 columns as flags, three segments."""
    s = dedup_by_key(stage(raw, specs.CHURN).drop("row_number"), "customer_id", order_by)
    return s.select(
        "customer_id", "surname", "credit_score", "geography", "gender", "age", "tenure",
        "balance", "num_of_products",
        C.int_flag(F.col("has_cr_card")).alias("has_cr_card"),
        C.int_flag(F.col("is_active_member")).alias("is_active_member"),
        "estimated_salary", C.int_flag(F.col("exited")).alias("exited"),
        R.age_group(F.col("age")).alias("age_group"),
        R.balance_segment(F.col("balance")).alias("balance_segment"),
        R.credit_score_segment(F.col("credit_score")).alias("credit_score_segment"),
        C.timestamp_literal(at).alias("etl_loaded_at"),
    )


TRX_SAMPLE_COLUMNS = (
    "transaction_id", "account_id", "transaction_amount", "transaction_date",
    "transaction_type", "location", "device_id", "ip_address", "merchant_id", "channel",
    "customer_age", "customer_occupation", "transaction_duration", "login_attempts",
    "account_balance", "previous_transaction_date", "etl_loaded_at",
)


def parse_trx_feed(staged: DataFrame) -> DataFrame:
    """Lenient typing of the second feed: bad values become NULL.

    A fractional or out-of-range whole-number field fails the job instead.
    """
    return staged.select(
        "transaction_id", "account_id",
        C.lenient_decimal(F.col("transaction_amount")).alias("transaction_amount"),
        C.lenient_timestamp(F.col("transaction_date")).alias("transaction_date"),
        "transaction_type", "location", "device_id", "ip_address", "merchant_id", "channel",
        C.lenient_whole_number(F.col("customer_age"), "smallint", "customer_age")
         .alias("customer_age"),
        "customer_occupation",
        C.lenient_whole_number(F.col("transaction_duration"), "int", "transaction_duration")
         .alias("transaction_duration"),
        C.lenient_whole_number(F.col("login_attempts"), "smallint", "login_attempts")
         .alias("login_attempts"),
        C.lenient_decimal(F.col("account_balance")).alias("account_balance"),
        C.lenient_timestamp(F.col("previous_transaction_date"))
         .alias("previous_transaction_date"),
        "line_no",
    )


def trx_sample(raw: DataFrame, at: TimeLike = None) -> DataFrame:
    """Lenient load of the second feed: first delivered row per id, NULL ids dropped."""
    s = stage(raw, specs.TRX_FEED)
    first = keep_first(s, "transaction_id", "line_no").where(F.col("transaction_id").isNotNull())
    return (parse_trx_feed(first)
            .withColumn("etl_loaded_at", C.timestamp_literal(at))
            .select(*TRX_SAMPLE_COLUMNS))


def trx_sample_metrics(raw: DataFrame) -> DataFrame:
    """Load counts of the second feed in one pass over the ids.

    rows_extracted: rows read; duplicates_removed: rows beyond the first per
    id, NULL ids counted as one id; rows_loaded: distinct non-NULL ids.
    """
    s = stage(raw, specs.TRX_FEED)
    per_id = s.groupBy("transaction_id").agg(F.count(F.lit(1)).alias("n"))
    return per_id.agg(
        F.lit(f"{specs.TRX_FEED.name}").alias("source"),
        F.lit("trx_sample").alias("target"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows_extracted"),
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("duplicates_removed"),
        F.count("transaction_id").cast("bigint").alias("rows_loaded"),
    )


# ---------------------------------------------------------------------------
# The same loads as DuckDB SQL over the raw extracts (fixed as-of date and
# load time), used to test the Spark loads.

DIM_CUSTOMERS_SQL = f"""
SELECT customer_id, customer_code, full_name, gender,
       {S.strict_date('birth_date')} AS birth_date, email, phone, segment, job_segment,
       city, province, {S.strict_date('registration_date')} AS registration_date, branch_id,
       coalesce(lower(is_active) = 'true', false) AS is_active, credit_score, estimated_salary,
       {S.years(S.strict_date('birth_date'), S.AS_OF_SQL)} AS age,
       CASE WHEN credit_score < 580 THEN 'Poor' WHEN credit_score < 670 THEN 'Fair'
            WHEN credit_score < 740 THEN 'Good' WHEN credit_score < 800 THEN 'Very Good'
            ELSE 'Exceptional' END AS credit_score_segment,
       CASE WHEN estimated_salary < 5000000 THEN 'Low'
            WHEN estimated_salary < 15000000 THEN 'Lower Middle'
            WHEN estimated_salary < 30000000 THEN 'Middle'
            WHEN estimated_salary < 50000000 THEN 'Upper Middle' ELSE 'High' END AS salary_segment,
       {S.LOAD_TIME_SQL} AS etl_loaded_at
FROM ({S.dedup(specs.CUSTOMERS)})
"""

_CLOSE_DATE_SQL = S.strict_date("nullif(close_date, '')")

DIM_ACCOUNTS_SQL = f"""
SELECT account_id, account_no, upper(account_type) AS account_type, product_name,
       upper(currency) AS currency, {S.strict_date('open_date')} AS open_date,
       {_CLOSE_DATE_SQL} AS close_date, upper(status) AS status,
       interest_rate, customer_id, branch_id,
       {S.years(S.strict_date('open_date'), f"coalesce({_CLOSE_DATE_SQL}, {S.AS_OF_SQL})")}
         AS account_age_years,
       CASE WHEN interest_rate = 0 THEN 'No Interest' WHEN interest_rate < 2 THEN 'Low Interest'
            WHEN interest_rate < 4 THEN 'Medium Interest' ELSE 'High Interest' END
         AS interest_segment,
       {S.LOAD_TIME_SQL} AS etl_loaded_at
FROM ({S.dedup(specs.ACCOUNTS)})
"""

DIM_BRANCHES_SQL = f"""
SELECT branch_id, branch_code, branch_name, city, province, region, branch_type,
       {S.strict_date('open_date')} AS open_date,
       coalesce(lower(is_active) = 'true', false) AS is_active,
       {S.years(S.strict_date('open_date'), S.AS_OF_SQL)} AS branch_age_years,
       CASE upper(branch_type) WHEN 'KCU' THEN 'Kantor Cabang Utama'
            WHEN 'KCP' THEN 'Kantor Cabang Pembantu' WHEN 'KK' THEN 'Kantor Kas'
            ELSE 'Lainnya' END AS branch_type_name,
       {S.LOAD_TIME_SQL} AS etl_loaded_at
FROM ({S.dedup(specs.BRANCHES)})
"""

DIM_CHANNELS_SQL = f"""
SELECT channel_id, upper(channel_code) AS channel_code, channel_name,
       upper(channel_category) AS channel_category,
       coalesce(lower(is_digital) = 'true', false) AS is_digital, description,
       CASE WHEN coalesce(lower(is_digital) = 'true', false) THEN 'Digital Service'
            WHEN upper(channel_category) = 'PHYSICAL' THEN 'Conventional Physical'
            ELSE 'Hybrid / Other' END AS channel_classification,
       {S.LOAD_TIME_SQL} AS etl_loaded_at
FROM ({S.dedup(specs.CHANNELS)})
"""

BUILD_CALENDAR_SQL = f"""
WITH hol AS (
  SELECT DISTINCT {S.strict_date(S.na('holiday_date'))} AS d FROM holidays
  WHERE {S.na('holiday_date')} IS NOT NULL
), days AS (
  SELECT CAST(g.generate_series AS DATE) AS full_date
  FROM generate_series(DATE '2023-01-01', DATE '2025-12-31', INTERVAL 1 DAY) g
)
SELECT CAST(strftime(full_date, '%Y%m%d') AS INTEGER) AS date_id, full_date,
       CAST(year(full_date) AS INTEGER) AS year, CAST(quarter(full_date) AS INTEGER) AS quarter,
       CAST(month(full_date) AS INTEGER) AS month,
       ['Januari','Februari','Maret','April','Mei','Juni','Juli','Agustus','September',
        'Oktober','November','Desember'][month(full_date)] AS month_name,
       CAST(weekofyear(full_date) AS INTEGER) AS week_of_year,
       CAST(day(full_date) AS INTEGER) AS day_of_month,
       CAST(isodow(full_date) AS INTEGER) AS day_of_week,
       ['Senin','Selasa','Rabu','Kamis','Jumat','Sabtu','Minggu'][isodow(full_date)] AS day_name,
       isodow(full_date) >= 6 AS is_weekend,
       full_date IN (SELECT d FROM hol) AS is_holiday
FROM days
"""

DIM_DATE_SQL = f"""
SELECT date_id, full_date, CAST(year AS SMALLINT) AS year, CAST(quarter AS SMALLINT) AS quarter,
       CAST(month AS SMALLINT) AS month, month_name, CAST(week_of_year AS SMALLINT) AS week_of_year,
       CAST(day_of_month AS SMALLINT) AS day_of_month, CAST(day_of_week AS SMALLINT) AS day_of_week,
       day_name, is_weekend, is_holiday, {S.LOAD_TIME_SQL} AS etl_loaded_at
FROM ({BUILD_CALENDAR_SQL})
"""

def fact_sql(deduped: str) -> str:
    """The fact's typed projection over a SELECT of deduplicated staged rows."""
    return f"""
SELECT transaction_id, transaction_code, account_id, customer_id, branch_id, channel_id,
       {S.strict_date('transaction_date')} AS transaction_date,
       {S.strict_ts('transaction_at')} AS transaction_at,
       upper(transaction_type) AS transaction_type, amount, balance_before, balance_after,
       upper(status) AS status, reference_no,
       CAST(hour({S.strict_ts('transaction_at')}) AS SMALLINT) AS transaction_hour,
       coalesce(amount >= 5000000, false) AS is_high_value_trx,
       coalesce(balance_before - amount = balance_after OR balance_before + amount = balance_after,
                false) AS is_balance_consistent,
       {S.LOAD_TIME_SQL} AS etl_loaded_at
FROM ({deduped})
"""


FACT_TRANSACTIONS_SQL = fact_sql(S.dedup(specs.TRANSACTIONS))

DIM_FRAUD_LABELS_SQL = f"""
SELECT transaction_id, transaction_code, coalesce(lower(is_fraud) = 'true', false) AS is_fraud,
       upper(coalesce(nullif(fraud_type, ''), 'NOT FRAUD')) AS fraud_type,
       CAST(coalesce(nullif(fraud_score, ''), '0.0000') AS DECIMAL(5,4)) AS fraud_score,
       {S.strict_ts('flagged_at')} AS flagged_at,
       CASE WHEN CAST(coalesce(nullif(fraud_score, ''), '0.0000') AS DECIMAL(5,4)) >= 0.8 THEN 'CRITICAL'
            WHEN CAST(coalesce(nullif(fraud_score, ''), '0.0000') AS DECIMAL(5,4)) >= 0.5 THEN 'HIGH RISK'
            WHEN CAST(coalesce(nullif(fraud_score, ''), '0.0000') AS DECIMAL(5,4)) >= 0.25 THEN 'MEDIUM RISK'
            ELSE 'LOW RISK' END AS fraud_risk_level,
       {S.LOAD_TIME_SQL} AS etl_loaded_at
FROM ({S.dedup(specs.FRAUD_LABELS)})
"""

_CHURN_NO_ROW = specs.ExtractSpec(
    name="churn_records", columns=specs.CHURN.columns[1:], key="customer_id",
    renames=specs.CHURN.renames)

CHURN_CLEAN_SQL = f"""
SELECT customer_id, surname, credit_score, geography, gender, age, tenure, balance,
       num_of_products, has_cr_card <> 0 AS has_cr_card, is_active_member <> 0 AS is_active_member,
       estimated_salary, exited <> 0 AS exited,
       CASE WHEN age < 30 THEN 'Young' WHEN age BETWEEN 30 AND 45 THEN 'Middle'
            WHEN age BETWEEN 46 AND 60 THEN 'Senior' ELSE 'Elder' END AS age_group,
       CASE WHEN balance = 0 THEN 'Zero' WHEN balance < 50000 THEN 'Low'
            WHEN balance < 100000 THEN 'Medium' WHEN balance < 150000 THEN 'High'
            ELSE 'Very High' END AS balance_segment,
       CASE WHEN credit_score < 580 THEN 'Poor' WHEN credit_score < 670 THEN 'Fair'
            WHEN credit_score < 740 THEN 'Good' WHEN credit_score < 800 THEN 'Very Good'
            ELSE 'Exceptional' END AS credit_score_segment,
       {S.LOAD_TIME_SQL} AS etl_loaded_at
FROM ({S.dedup(_CHURN_NO_ROW)})
"""


def _plain_sql(c: str, typ: str) -> str:
    return f"CASE WHEN regexp_matches({c}, '^\\s*[+-]?(\\d+\\.?\\d*|\\.\\d+)\\s*$') THEN TRY_CAST({c} AS {typ}) END"


def _whole_sql(c: str, typ: str) -> str:
    return f"CAST({_plain_sql(c, 'DECIMAL(38,10)')} AS {typ})"


def _lenient_ts_sql(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') "
            f"THEN TRY_CAST({c} AS TIMESTAMP) END")


TRX_SAMPLE_SQL = f"""
SELECT transaction_id, account_id, {_plain_sql('transaction_amount', 'DECIMAL(18,2)')} AS transaction_amount,
       {_lenient_ts_sql('transaction_date')} AS transaction_date, transaction_type, location,
       device_id, ip_address, merchant_id, channel,
       {_whole_sql('customer_age', 'SMALLINT')} AS customer_age, customer_occupation,
       {_whole_sql('transaction_duration', 'INTEGER')} AS transaction_duration,
       {_whole_sql('login_attempts', 'SMALLINT')} AS login_attempts,
       {_plain_sql('account_balance', 'DECIMAL(18,2)')} AS account_balance,
       {_lenient_ts_sql('previous_transaction_date')} AS previous_transaction_date,
       {S.LOAD_TIME_SQL} AS etl_loaded_at
FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY line_no)
                     AS rn__ FROM ({S.staged(specs.TRX_FEED)})) WHERE rn__ = 1)
WHERE transaction_id IS NOT NULL
"""

TRX_SAMPLE_LOAD_REPORT_SQL = f"""
SELECT 'trx_feed' AS source, 'trx_sample' AS target, CAST(count(*) AS BIGINT) AS rows_extracted,
       CAST(count(*) - count(DISTINCT transaction_id)
            - CASE WHEN count(*) FILTER (WHERE transaction_id IS NULL) > 0 THEN 1 ELSE 0 END
            AS BIGINT) AS duplicates_removed,
       CAST(count(DISTINCT transaction_id) AS BIGINT) AS rows_loaded
FROM ({S.staged(specs.TRX_FEED)})
"""
