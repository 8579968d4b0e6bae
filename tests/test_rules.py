"""Band edges, flags and calendar parts on rows built here."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerwork.functions import calendar as cal
from ledgerwork.functions import columns as C
from ledgerwork.functions import rules as R


def one_column(spark, values, typ):
    return spark.createDataFrame([(v,) for v in values], f"v {typ}")


def apply(spark, values, typ, fn):
    df = one_column(spark, values, typ).withColumn("_i", F.monotonically_increasing_id())
    return [r[0] for r in df.orderBy("_i").select(fn(F.col("v"))).collect()]


def test_credit_score_segment(spark):
    got = apply(spark, [579, 580, 669, 670, 739, 740, 799, 800, None], "smallint",
                R.credit_score_segment)
    assert got == ["Poor", "Fair", "Fair", "Good", "Good", "Very Good", "Very Good",
                   "Exceptional", "Exceptional"]


def test_salary_segment(spark):
    got = apply(spark, [Decimal("4999999.99"), Decimal(5000000), Decimal(15000000),
                        Decimal(30000000), Decimal(50000000), None], "decimal(18,2)",
                R.salary_segment)
    assert got == ["Low", "Lower Middle", "Middle", "Upper Middle", "High", "High"]


def test_age_group(spark):
    got = apply(spark, [29, 30, 45, 46, 60, 61, None], "smallint", R.age_group)
    assert got == ["Young", "Middle", "Middle", "Senior", "Senior", "Elder", "Elder"]


def test_balance_segment(spark):
    got = apply(spark, [Decimal(-1), Decimal(0), Decimal("0.01"), Decimal(50000),
                        Decimal(100000), Decimal(150000), None], "decimal(18,2)",
                R.balance_segment)
    assert got == ["Low", "Zero", "Low", "Medium", "High", "Very High", "Very High"]


def test_interest_segment_after_staging_rounds(spark):
    # 1.996 is staged as decimal(5,2), which rounds it to 2.00 before the rule runs.
    raw = [Decimal(-1), Decimal(0), Decimal("1.99"), Decimal("1.996"), Decimal(4), None]
    got = apply(spark, raw, "decimal(6,3)", lambda c: R.interest_segment(c.cast("decimal(5,2)")))
    assert got == ["Low Interest", "No Interest", "Low Interest", "Medium Interest",
                   "High Interest", "High Interest"]


def test_branch_type_name(spark):
    got = apply(spark, ["kcu", "KK", "X", None], "string", R.branch_type_name)
    assert got == ["Kantor Cabang Utama", "Kantor Kas", "Lainnya", "Lainnya"]


def test_channel_classification(spark):
    df = spark.createDataFrame([("True", "PHYSICAL"), ("False", "physical"), ("False", "DIGITAL"),
                                ("yes", None)], "d string, c string")
    got = [r[0] for r in df.select(R.channel_classification(
        C.text_flag(F.col("d")), F.upper("c"))).collect()]
    assert got == ["Digital Service", "Conventional Physical", "Hybrid / Other", "Hybrid / Other"]


def test_fraud_risk_level_from_rounded_score(spark):
    got = apply(spark, ["0.2499", "0.25", "0.5", "0.79995", None], "string",
                lambda c: R.fraud_risk_level(F.coalesce(c, F.lit("0")).cast("decimal(5,4)")))
    assert got == ["LOW RISK", "MEDIUM RISK", "HIGH RISK", "CRITICAL", "LOW RISK"]


def test_high_value_and_balance_consistency(spark):
    got = apply(spark, [Decimal("4999999.99"), Decimal(5000000), None], "decimal(18,2)",
                R.is_high_value)
    assert got == [False, True, False]
    df = spark.createDataFrame(
        [(Decimal(100), Decimal(30), Decimal(70)), (Decimal(100), Decimal(30), Decimal(130)),
         (Decimal(100), Decimal(30), Decimal(71)), (Decimal("0.10"), Decimal("0.20"), Decimal("0.30")),
         (None, Decimal(30), Decimal(70))], "b decimal(18,2), a decimal(18,2), f decimal(18,2)")
    got = [r[0] for r in df.select(R.is_balance_consistent(F.col("b"), F.col("a"), F.col("f"))).collect()]
    assert got == [True, True, False, True, False]


def test_flags(spark):
    assert apply(spark, ["True", "TRUE", "yes", "1", " true", None], "string", C.text_flag) == \
        [True, True, False, False, False, False]
    assert apply(spark, [0, 1, 2, None], "smallint", C.int_flag) == [False, True, True, None]


def test_completed_years(spark):
    df = spark.createDataFrame([(dt.date(2000, 2, 29), dt.date(2023, 2, 28)),
                                (dt.date(2000, 2, 29), dt.date(2023, 3, 1)),
                                (dt.date(2024, 6, 1), dt.date(2024, 1, 1))], "a date, b date")
    got = [r[0] for r in df.select(C.completed_years(F.col("a"), F.col("b"))).collect()]
    assert got == [22, 23, 0]


def test_calendar_parts(spark):
    d = spark.createDataFrame([(dt.date(2023, 1, 1),)], "d date")
    r = d.select(cal.date_id(F.col("d")), F.weekofyear("d"), cal.iso_weekday(F.col("d")),
                 cal.day_name(cal.iso_weekday(F.col("d"))), cal.month_name(F.month("d"))).first()
    assert tuple(r) == (20230101, 52, 7, "Minggu", "Januari")


def test_half_up_ratio_is_exact(spark):
    # One 100.00 among 20,000 zeros averages to 0.005 exactly less than half a cent.
    df = spark.createDataFrame([(Decimal("100.00"), 20001), (Decimal("-5.00"), 200),
                                (Decimal("1.00"), 0)], "s decimal(28,2), n long")
    got = [r[0] for r in df.select(C.half_up_ratio(F.col("s"), F.col("n"))).collect()]
    assert got == [Decimal("0.00"), Decimal("-0.03"), None]


def test_lenient_feed_numbers(spark):
    got = apply(spark, ["25.0", "x", None, "7"], "string",
                lambda c: C.lenient_whole_number(c, "smallint", "customer_age"))
    assert got == [25, None, None, 7]


def test_lenient_feed_fraction_fails(spark):
    import pytest
    with pytest.raises(Exception):
        apply(spark, ["25.5"], "string", lambda c: C.lenient_whole_number(c, "smallint", "age"))
