"""Reports over time: interest, customer retention, value by past segment, branch forecasts."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwork.functions import calendar as cal
from ledgerwork.functions.columns import date_literal, half_up_ratio, half_up_ratio_sql
from ledgerwork.plans import loads as L
from ledgerwork.plans.reports import with_owner
from ledgerwork.plans.risk import ACCOUNT_END_OF_DAY_BALANCE_SQL
from ledgerwork.plans.sqltext import with_loaded

YEAR_END = _dt.date(2025, 12, 31)
FORECAST_CUTOFF = _dt.date(2025, 10, 1)
FORECAST_DAYS = 28
# A forecast averages this many past weeks.
FORECAST_WEEKS = 8


def account_interest_accrual(end_of_day: DataFrame, accounts: DataFrame,
                             end: _dt.date | str = YEAR_END) -> DataFrame:
    """Average daily balance and interest per account and month.

    A closing balance holds until the account's next one, its close date or
    ``end``. Each such span is split at month ends and weighted by its days,
    so no row per day is made.
    """
    last_day = date_literal(end)
    balances = end_of_day.where(F.col("closing_balance").isNotNull()
                                & (F.col("transaction_date") <= last_day))
    following = F.lead("transaction_date").over(
        Window.partitionBy("account_id").orderBy("transaction_date"))
    spans = (balances.select("account_id", "closing_balance", F.col("transaction_date").alias("since"),
                             F.coalesce(following, F.date_add(last_day, 1)).alias("next"))
             .join(accounts.select("account_id", "close_date", "interest_rate"), "account_id")
             .withColumn("until", F.least("next", "close_date"))
             .where(F.col("until") > F.col("since")))
    months = F.sequence(cal.month_start(F.col("since")),
                        cal.month_start(F.date_sub("until", 1)), F.expr("INTERVAL 1 MONTH"))
    parts = spans.withColumn("month_start", F.explode(months)).withColumn(
        "days", F.datediff(F.least("until", F.add_months("month_start", 1)),
                           F.greatest("since", "month_start")))
    per = parts.groupBy("account_id", "month_start", "interest_rate").agg(
        F.sum("days").cast("int").alias("days"),
        F.sum(F.col("closing_balance") * F.col("days")).cast("decimal(30,2)").alias("total"))
    return per.select(
        "account_id", "month_start", "days",
        half_up_ratio(F.col("total"), F.col("days")).alias("average_balance"),
        # Rate in percent a year of 365 days; both sides times 100 keep the numerator exact.
        half_up_ratio(F.col("total") * F.col("interest_rate") * 100, F.lit(3_650_000))
        .alias("interest"))


def customer_cohort_retention(fact: DataFrame, accounts: DataFrame,
                              customers: DataFrame) -> DataFrame:
    """Customers by month of first successful transaction, and how many are active later."""
    per = (fact.where((F.col("status") == "SUCCESS") & F.col("transaction_date").isNotNull())
           .select("account_id", cal.month_start(F.col("transaction_date")).alias("month"))
           .distinct())
    active = with_owner(per, accounts, customers, ()).select("customer_id", "month").distinct()
    started = active.withColumn("cohort_month",
                                F.min("month").over(Window.partitionBy("customer_id")))
    months = F.months_between("month", "cohort_month").cast("int")
    counts = (started.groupBy("cohort_month", months.alias("months_since"))
              .agg(F.count(F.lit(1)).alias("active_customers")))
    everyone = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return counts.withColumn("cohort_customers", everyone).select(
        "cohort_month", "months_since", "cohort_customers", "active_customers",
        half_up_ratio(F.col("active_customers") * 100, F.col("cohort_customers"))
        .cast("decimal(5,2)").alias("retention_pct"))


def monthly_value_by_segment_at_time(fact: DataFrame, accounts: DataFrame,
                                     history: DataFrame) -> DataFrame:
    """Monthly value per segment that the account's customer had on the transaction's day.

    Transactions without a known customer on their day count under a NULL segment.
    """
    per = (fact.where((F.col("status") == "SUCCESS") & F.col("transaction_date").isNotNull())
           .groupBy("account_id", F.col("transaction_date").alias("day"))
           .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("s")))
    owned = per.join(accounts.select("account_id", "customer_id"), "account_id", "left")
    h = history.select(F.col("customer_id").alias("owner"), "segment", "valid_from", "valid_to")
    valid = ((F.col("customer_id") == F.col("owner")) & (F.col("valid_from") <= F.col("day"))
             & (F.col("valid_to").isNull() | (F.col("day") < F.col("valid_to"))))
    return (owned.join(h, valid, "left")
            .groupBy(cal.month_start(F.col("day")).alias("month_start"), "segment")
            .agg(F.sum("n").cast("bigint").alias("transactions"),
                 F.sum("s").cast("decimal(38,2)").alias("total_amount")))


def branch_volume_forecast(fact: DataFrame, cutoff: _dt.date | str = FORECAST_CUTOFF) -> DataFrame:
    """Expected transactions per branch and day for the four weeks from ``cutoff`` on.

    The forecast is the branch's average count on the same weekday over the
    eight weeks before; later transactions are not read.
    """
    cut = date_literal(cutoff)
    recent = F.col("transaction_date") >= F.date_sub(cut, 7 * FORECAST_WEEKS)
    weekday = F.pmod(F.datediff("transaction_date", cut), F.lit(7))
    per = (fact.where(F.col("branch_id").isNotNull() & (F.col("transaction_date") < cut))
           .groupBy("branch_id")
           .agg(F.array(*[F.count_if(recent & (weekday == k)) for k in range(7)]).alias("counts")))
    ahead = per.select("branch_id", "counts",
                       F.explode(F.sequence(F.lit(0), F.lit(FORECAST_DAYS - 1))).alias("k"))
    return ahead.select("branch_id", F.date_add(cut, F.col("k")).alias("forecast_date"),
                        (F.get("counts", F.col("k") % 7) / F.lit(FORECAST_WEEKS)).cast("double")
                        .alias("forecast_transactions"))


def forecast_errors(forecast: DataFrame, fact: DataFrame,
                    cutoff: _dt.date | str = FORECAST_CUTOFF) -> DataFrame:
    """Root mean squared error of a forecast and of repeating the last week before ``cutoff``."""
    cut = date_literal(cutoff)
    counts = (fact.where((F.col("transaction_date") >= F.date_sub(cut, 7))
                         & (F.col("transaction_date") < F.date_add(cut, FORECAST_DAYS)))
              .groupBy("branch_id", "transaction_date").agg(F.count(F.lit(1)).alias("n")))
    actual = counts.withColumnsRenamed({"transaction_date": "forecast_date", "n": "actual"})
    repeated = counts.withColumnsRenamed({"transaction_date": "week_before", "n": "repeated"})
    week_before = F.date_add(F.date_sub(cut, 7), F.datediff("forecast_date", cut) % 7)
    both = (forecast.withColumn("week_before", week_before)
            .join(actual, ["branch_id", "forecast_date"], "left")
            .join(repeated, ["branch_id", "week_before"], "left").fillna(0, ["actual", "repeated"]))

    def rmse(guess: str) -> F.Column:
        return F.sqrt(F.avg(F.pow(F.col(guess) - F.col("actual"), 2)))

    return both.agg(rmse("forecast_transactions").alias("forecast_error"),
                    rmse("repeated").alias("repeat_error"))


# ---------------------------------------------------------------------------
# Reference statements in DuckDB SQL over the raw extracts.

_FAC = {"fact": L.FACT_TRANSACTIONS_SQL, "dim_accounts": L.DIM_ACCOUNTS_SQL}

# One row per account and day, each with the latest balance up to that day.
ACCOUNT_INTEREST_ACCRUAL_SQL = with_loaded(f"""
, balances AS (SELECT * FROM eod WHERE closing_balance IS NOT NULL AND transaction_date <= DATE '{YEAR_END}'),
days AS (SELECT account_id, close_date, interest_rate,
           CAST(unnest(range(DATE '2022-01-01', DATE '{YEAR_END}' + 1, INTERVAL 1 DAY)) AS DATE) AS day
         FROM dim_accounts),
held AS (SELECT d.account_id, d.interest_rate, d.day, b.closing_balance
         FROM days d ASOF JOIN balances b ON d.account_id = b.account_id AND d.day >= b.transaction_date
         WHERE d.close_date IS NULL OR d.day < d.close_date),
months AS (SELECT account_id, CAST(date_trunc('month', day) AS DATE) AS month_start, interest_rate,
             CAST(count(*) AS INTEGER) AS days, CAST(sum(closing_balance) AS DECIMAL(30,2)) AS total
           FROM held GROUP BY ALL)
SELECT account_id, month_start, days, {half_up_ratio_sql('total', 'days')} AS average_balance,
       {half_up_ratio_sql('total * interest_rate * 100', '3650000')} AS interest
FROM months
""", eod=ACCOUNT_END_OF_DAY_BALANCE_SQL, dim_accounts=L.DIM_ACCOUNTS_SQL)

CUSTOMER_COHORT_RETENTION_SQL = with_loaded(f"""
, active AS (SELECT DISTINCT c.customer_id, CAST(date_trunc('month', f.transaction_date) AS DATE) AS month
             FROM fact f JOIN dim_accounts a USING (account_id)
             JOIN dim_customers c ON c.customer_id = a.customer_id
             WHERE f.status = 'SUCCESS' AND f.transaction_date IS NOT NULL),
cohorts AS (SELECT customer_id, min(month) AS cohort_month FROM active GROUP BY customer_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_customers FROM cohorts GROUP BY cohort_month),
counts AS (SELECT cohort_month, CAST(datediff('month', cohort_month, month) AS INTEGER) AS months_since,
             count(*) AS active_customers
           FROM active JOIN cohorts USING (customer_id) GROUP BY ALL)
SELECT cohort_month, months_since, cohort_customers, active_customers,
       CAST({half_up_ratio_sql('active_customers * 100', 'cohort_customers')} AS DECIMAL(5,2)) AS retention_pct
FROM counts JOIN sizes USING (cohort_month)
""", **_FAC, dim_customers=L.DIM_CUSTOMERS_SQL)

BRANCH_VOLUME_FORECAST_SQL = with_loaded(f"""
, past AS (SELECT branch_id, transaction_date FROM fact
           WHERE branch_id IS NOT NULL AND transaction_date < DATE '{FORECAST_CUTOFF}'),
ahead AS (SELECT branch_id, CAST(unnest(range(DATE '{FORECAST_CUTOFF}',
            DATE '{FORECAST_CUTOFF}' + {FORECAST_DAYS}, INTERVAL 1 DAY)) AS DATE) AS forecast_date
          FROM (SELECT DISTINCT branch_id FROM past))
SELECT a.branch_id, forecast_date, count(p.branch_id) / {FORECAST_WEEKS}.0::DOUBLE AS forecast_transactions
FROM ahead a LEFT JOIN past p ON p.branch_id = a.branch_id
  AND isodow(p.transaction_date) = isodow(a.forecast_date)
  AND p.transaction_date >= DATE '{FORECAST_CUTOFF}' - {7 * FORECAST_WEEKS}
GROUP BY ALL
""", fact=L.FACT_TRANSACTIONS_SQL)
