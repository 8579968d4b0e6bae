"""Activity analytics: channels, calendar, branches, segments, products, customers.

As in the standard reports, facts are aggregated by their join key before
they meet a dimension, so each join sees one row per key.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwork.functions import calendar as cal
from ledgerwork.functions import rules as R
from ledgerwork.functions.columns import date_literal, half_up_ratio, half_up_ratio_sql
from ledgerwork.operators.ranking import count_below
from ledgerwork.plans import loads as L
from ledgerwork.plans.reports import with_owner
from ledgerwork.plans.sqltext import with_loaded
from ledgerwork.settings import DEFAULT_AS_OF, checkpointed


def _dec(c: F.Column) -> F.Column:
    return c.cast("decimal(38,2)")


def hourly_channel_profile(fact: DataFrame) -> DataFrame:
    """Count, value and success rate per channel id and hour, NULLs and orphans kept."""
    g = fact.groupBy("channel_id", "transaction_hour").agg(
        F.count(F.lit(1)).alias("transactions"),
        _dec(F.sum("amount")).alias("total_amount"),
        F.count_if(F.col("status") == "SUCCESS").alias("ok"))
    return g.select("channel_id", "transaction_hour", "transactions", "total_amount",
                    half_up_ratio(F.col("ok") * 100, F.col("transactions")).alias("success_pct"))


def day_type(calendar: DataFrame) -> F.Column:
    return (F.when(F.col("is_holiday"), "HOLIDAY").when(F.col("is_weekend"), "WEEKEND")
            .otherwise("WORKDAY"))


def calendar_volume_profile(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Average daily volume on workdays, weekends and holidays."""
    per_day = (fact.groupBy(F.col("transaction_date").alias("full_date"))
               .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("s")))
    days = calendar.select("full_date", day_type(calendar).alias("day_type"))
    # The calendar side is bounded by its date range; the fact side is one row per date.
    j = days.join(per_day, "full_date", "left")
    g = j.groupBy("day_type").agg(
        F.count(F.lit(1)).alias("calendar_days"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("transactions"),
        _dec(F.sum("s")).alias("total_amount"))
    return g.select("day_type", "calendar_days", "transactions", "total_amount",
                    half_up_ratio(F.col("transactions"), F.col("calendar_days"))
                    .alias("avg_transactions_per_day"))


def branch_monthly_growth(fact: DataFrame, branches: DataFrame) -> DataFrame:
    """Monthly value per branch and growth against the branch's previous active month."""
    per = (fact.where(F.col("transaction_date").isNotNull())
           .groupBy("branch_id", cal.month_start(F.col("transaction_date")).alias("month_start"))
           .agg(F.count(F.lit(1)).alias("transactions"), _dec(F.sum("amount")).alias("total_amount")))
    j = per.join(branches.select("branch_id", "branch_name", "region"),
                 "branch_id")
    prev = F.lag("total_amount").over(Window.partitionBy("branch_id").orderBy("month_start"))
    j = j.withColumn("previous_total_amount", prev)
    return j.select("branch_id", "month_start", "branch_name", "region", "transactions",
                    "total_amount", "previous_total_amount",
                    half_up_ratio((F.col("total_amount") - F.col("previous_total_amount")) * 100,
                                  F.col("previous_total_amount")).alias("growth_pct"))


def monthly_active_customers_by_segment(fact: DataFrame, accounts: DataFrame,
                                        customers: DataFrame) -> DataFrame:
    """Distinct customers with a successful transaction per month and segment."""
    per = (fact.where((F.col("status") == "SUCCESS") & F.col("transaction_date").isNotNull())
           .groupBy("account_id", cal.month_start(F.col("transaction_date")).alias("month_start"))
           .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("s")))
    j = with_owner(per, accounts, customers, ("segment",))
    return j.groupBy("month_start", "segment").agg(
        F.count_distinct("customer_id").alias("active_customers"),
        F.sum("n").cast("bigint").alias("transactions"),
        _dec(F.sum("s")).alias("total_amount"))


def customer_rfm_scores(fact: DataFrame, accounts: DataFrame, customers: DataFrame,
                        as_of: _dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Recency, frequency and monetary value with 1-5 scores against all customers.

    A score is 1 + floor(5 * W / N), W counting customers strictly worse.
    W comes from an exact distributed rank, so no unbounded group meets in one task.
    """
    asof = date_literal(as_of)
    per = (fact.where((F.col("status") == "SUCCESS") & (F.col("transaction_date") < asof))
           .groupBy("account_id")
           .agg(F.max("transaction_date").alias("last"), F.count(F.lit(1)).alias("n"),
                F.sum("amount").alias("s")))
    j = with_owner(per, accounts, customers, ())
    rfm = j.groupBy("customer_id").agg(
        F.datediff(asof, F.max("last")).alias("recency_days"),
        F.sum("n").cast("bigint").alias("frequency"),
        _dec(F.coalesce(F.sum("s"), F.lit(0))).alias("monetary"))
    rfm = rfm.transform(checkpointed)
    n = rfm.count()
    scored = count_below(rfm, "recency_days", "w_r", descending=True)
    scored = count_below(scored, "frequency", "w_f")
    scored = count_below(scored, "monetary", "w_m")

    def score(w: str) -> F.Column:
        return (F.floor(F.col(w) * 5 / F.lit(n)) + 1).cast("int")

    return scored.select("customer_id", F.col("recency_days").cast("int"), "frequency",
                         "monetary", score("w_r").alias("r_score"), score("w_f").alias("f_score"),
                         score("w_m").alias("m_score"))


def high_value_daily_summary(fact: DataFrame) -> DataFrame:
    g = (fact.where(F.col("transaction_date").isNotNull()).groupBy("transaction_date")
         .agg(F.count(F.lit(1)).alias("transactions"),
              F.count_if(F.col("is_high_value_trx")).alias("high_value_transactions"),
              _dec(F.coalesce(F.sum(F.when(F.col("is_high_value_trx"), F.col("amount"))),
                              F.lit(0))).alias("high_value_amount")))
    return g.select("*", half_up_ratio(F.col("high_value_transactions") * 100,
                                       F.col("transactions")).alias("high_value_pct"))


def approx_distinct_customers_by_branch_month(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per branch and month."""
    return (fact.where(F.col("branch_id").isNotNull() & F.col("transaction_date").isNotNull()
                       & F.col("customer_id").isNotNull())
            .groupBy("branch_id", cal.month_start(F.col("transaction_date")).alias("month_start"))
            .agg(F.approx_count_distinct("customer_id", rsd).cast("bigint")
                 .alias("approx_customers")))


def approx_amount_quantiles_by_type(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of amount per type (rank error about 1/accuracy)."""
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    g = (fact.where(F.col("amount").isNotNull()).groupBy("transaction_type")
         .agg(F.count("amount").alias("n"), q.alias("q")))
    return g.select("transaction_type", "n",
                    *[F.col("q")[i].cast("decimal(18,2)").alias(n)
                      for i, n in enumerate(("p50", "p90", "p99"))])


def heavy_hitter_accounts(fact: DataFrame, share: float = 0.01) -> DataFrame:
    """Accounts carrying at least ``share`` of all facts, with their counts.

    Counts are exact: a partially aggregated count per account is cheap at
    any scale, so there is no need to approximate.
    """
    per = fact.groupBy("account_id").agg(F.count(F.lit(1)).alias("c")).transform(checkpointed)
    total = per.agg(F.sum("c")).first()[0] or 0
    return (per.where(F.col("account_id").isNotNull() & (F.col("c") >= F.lit(share * total)))
            .select("account_id", F.col("c").alias("approx_transactions"),
                    (F.col("c") * 100.0 / F.lit(total)).alias("share_pct")))


def churn_rate_by_segment(churn: DataFrame) -> DataFrame:
    g = churn.groupBy("geography", "age_group").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("exited")).alias("exited_customers"),
        F.count("exited").alias("known"))
    return g.select("geography", "age_group", "customers", "exited_customers",
                    half_up_ratio(F.col("exited_customers") * 100, F.col("known"))
                    .alias("exit_rate_pct"))


def churn_rollup(churn: DataFrame) -> DataFrame:
    """Exit counts and rates from geography/gender/age group up to a grand total."""
    g = churn.rollup("geography", "gender", "age_group").agg(
        (F.lit(3) - F.bit_count(F.grouping_id())).cast("int").alias("grouping_level"),
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("exited")).alias("exited_customers"),
        F.count("exited").alias("known"))
    return g.select("grouping_level", "geography", "gender", "age_group", "customers",
                    "exited_customers",
                    half_up_ratio(F.col("exited_customers") * 100, F.col("known"))
                    .alias("exit_rate_pct"))


def customer_360_profile(customers: DataFrame, accounts: DataFrame, fact: DataFrame,
                         labels: DataFrame) -> DataFrame:
    """One row per customer: accounts, activity and confirmed fraud."""
    confirmed = labels.where(F.col("is_fraud")).select("transaction_id", F.lit(1).alias("fraud"))
    per_acct = (fact.select("transaction_id", "account_id", "amount", "transaction_date")
                .join(confirmed, "transaction_id", "left").groupBy("account_id")
                .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("s"),
                     F.max("transaction_date").alias("last"), F.sum("fraud").alias("fraud")))
    acc = (accounts.select("account_id", "customer_id", "status")
           .join(per_acct, "account_id", "left")
           .groupBy("customer_id")
           .agg(F.count(F.lit(1)).alias("accounts"),
                F.count_if(F.col("status") == "ACTIVE").alias("active_accounts"),
                F.sum("n").alias("transactions"), _dec(F.sum("s")).alias("total_value"),
                F.max("last").alias("last_transaction_date"),
                F.sum("fraud").alias("confirmed_fraud")))
    j = customers.select("customer_id", "full_name", "segment").join(acc, "customer_id", "left")
    zero = F.lit(0).cast("bigint")
    return j.select("customer_id", "full_name", "segment",
                    F.coalesce("accounts", zero).alias("accounts"),
                    F.coalesce("active_accounts", zero).alias("active_accounts"),
                    F.coalesce(F.col("transactions").cast("bigint"), zero).alias("transactions"),
                    "total_value", "last_transaction_date",
                    F.coalesce(F.col("confirmed_fraud").cast("bigint"), zero)
                    .alias("confirmed_fraud"))


def pending_transaction_aging(fact: DataFrame, as_of: _dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    age = F.datediff(date_literal(as_of), F.col("transaction_date"))
    bucket = (F.when(age <= 7, "0-7").when(age <= 30, "8-30").when(age <= 90, "31-90")
              .otherwise(">90"))
    return (fact.where((F.col("status") == "PENDING") & F.col("transaction_date").isNotNull())
            .groupBy("branch_id", bucket.alias("age_bucket"))
            .agg(F.count(F.lit(1)).alias("pending_transactions"),
                 _dec(F.sum("amount")).alias("pending_amount"),
                 F.min("transaction_date").alias("oldest_date")))


def branch_customer_base(customers: DataFrame, branches: DataFrame) -> DataFrame:
    per = (customers.groupBy("branch_id")
           .agg(F.count(F.lit(1)).alias("customers"),
                F.count_if(F.col("is_active")).alias("active_customers"),
                F.sum("credit_score").alias("s"), F.count("credit_score").alias("c")))
    j = per.join(branches.select("branch_id", "branch_name", "region"),
                 "branch_id")
    return j.select("region", "branch_id", "branch_name", "customers", "active_customers",
                    half_up_ratio(F.col("s"), F.col("c")).alias("avg_credit_score"))


def digital_adoption_by_segment(fact: DataFrame, accounts: DataFrame, customers: DataFrame,
                                channels: DataFrame) -> DataFrame:
    per = (fact.where(F.col("transaction_date").isNotNull())
           .groupBy("account_id", "channel_id",
                    cal.month_start(F.col("transaction_date")).alias("month_start"))
           .agg(F.count(F.lit(1)).alias("n")))
    per = per.join(channels.select("channel_id", "is_digital"), "channel_id")
    j = with_owner(per, accounts, customers, ("segment",))
    g = j.groupBy("month_start", "segment").agg(
        F.sum("n").cast("bigint").alias("transactions"),
        F.coalesce(F.sum(F.when(F.col("is_digital"), F.col("n"))), F.lit(0)).cast("bigint")
         .alias("digital_transactions"),
        F.count_distinct(F.when(F.col("is_digital"), F.col("customer_id")))
         .alias("digital_customers"))
    return g.select("month_start", "segment", "transactions", "digital_transactions",
                    half_up_ratio(F.col("digital_transactions") * 100, F.col("transactions"))
                    .alias("digital_pct"), "digital_customers")


def product_cross_holding(accounts: DataFrame) -> DataFrame:
    """Customers per combination of account types held ('' when all types are NULL).

    The per-customer set holds distinct account types only, so it is bounded
    by the number of account types, not by the customer's account count.
    """
    per = (accounts.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
           .agg(F.array_join(F.array_sort(F.collect_set("account_type")), "+").alias("holding"),
                F.count(F.lit(1)).alias("n")))
    return per.groupBy("holding").agg(F.count(F.lit(1)).alias("customers"),
                                      F.sum("n").cast("bigint").alias("accounts"))


def segment_credit_salary_matrix(customers: DataFrame) -> DataFrame:
    return customers.groupBy("credit_score_segment", "salary_segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("is_active")).alias("active_customers"))


def interest_segment_summary(accounts: DataFrame) -> DataFrame:
    g = accounts.groupBy("account_type", "interest_segment").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.sum("interest_rate").alias("rs"), F.count("interest_rate").alias("rc"),
        F.count_if(F.col("status") == "CLOSED").alias("closed_accounts"),
        F.sum("account_age_years").alias("as_"), F.count("account_age_years").alias("ac"))
    return g.select("account_type", "interest_segment", "accounts",
                    half_up_ratio(F.col("rs"), F.col("rc")).alias("avg_interest_rate"),
                    "closed_accounts",
                    half_up_ratio(F.col("as_"), F.col("ac")).alias("avg_account_age_years"))


def transaction_type_mix_by_segment(fact: DataFrame, accounts: DataFrame,
                                    customers: DataFrame) -> DataFrame:
    """Facts per customer segment, one column per transaction type."""
    t = F.upper(F.col("transaction_type"))
    per = fact.groupBy("account_id", t.alias("t")).agg(F.count(F.lit(1)).alias("n"))
    j = with_owner(per, accounts, customers, ("segment",))

    def count_of(cond: F.Column) -> F.Column:
        return F.coalesce(F.sum(F.when(cond, F.col("n"))), F.lit(0)).cast("bigint")

    known = F.col("t").isin(*R.TRANSACTION_TYPES)
    cols = [count_of(F.col("t") == v).alias(v.lower()) for v in R.TRANSACTION_TYPES]
    return j.groupBy("segment").agg(
        *cols, count_of(~known | F.col("t").isNull()).alias("other_types"),
        F.sum("n").cast("bigint").alias("total"))


def first_transaction_lag(fact: DataFrame, accounts: DataFrame, customers: DataFrame) -> DataFrame:
    per = (fact.where(F.col("transaction_date").isNotNull()).groupBy("account_id")
           .agg(F.min("transaction_date").alias("first")))
    j = with_owner(per, accounts, customers, ("registration_date",))
    g = j.groupBy("customer_id", "registration_date").agg(
        F.min("first").alias("first_transaction_date"))
    return g.select("customer_id", "registration_date", "first_transaction_date",
                    F.datediff("first_transaction_date", "registration_date").alias("days_to_first"))


# ---------------------------------------------------------------------------
# Reference statements in DuckDB SQL over the raw extracts.

_F = {"fact": L.FACT_TRANSACTIONS_SQL}
_FAC = {"fact": L.FACT_TRANSACTIONS_SQL, "dim_accounts": L.DIM_ACCOUNTS_SQL,
        "dim_customers": L.DIM_CUSTOMERS_SQL}
_JOIN_OWNER = ("FROM fact f JOIN dim_accounts a ON f.account_id = a.account_id "
               "JOIN dim_customers c ON a.customer_id = c.customer_id")

HOURLY_CHANNEL_PROFILE_SQL = with_loaded(f"""
SELECT channel_id, transaction_hour, count(*) AS transactions,
       CAST(sum(amount) AS DECIMAL(38,2)) AS total_amount,
       {half_up_ratio_sql("count(*) FILTER (WHERE status = 'SUCCESS') * 100", 'count(*)')} AS success_pct
FROM fact GROUP BY 1, 2
""", **_F)

CALENDAR_VOLUME_PROFILE_SQL = with_loaded(f"""
SELECT day_type, count(*) AS calendar_days, CAST(coalesce(sum(n), 0) AS BIGINT) AS transactions,
       CAST(sum(s) AS DECIMAL(38,2)) AS total_amount,
       {half_up_ratio_sql('coalesce(sum(n), 0)', 'count(*)')} AS avg_transactions_per_day
FROM (SELECT CASE WHEN is_holiday THEN 'HOLIDAY' WHEN is_weekend THEN 'WEEKEND' ELSE 'WORKDAY' END
             AS day_type, d.full_date, p.n, p.s
      FROM dim_date d LEFT JOIN (SELECT transaction_date, count(*) AS n, sum(amount) AS s
                                 FROM fact GROUP BY 1) p ON d.full_date = p.transaction_date)
GROUP BY 1
""", fact=L.FACT_TRANSACTIONS_SQL, dim_date=L.DIM_DATE_SQL)

BRANCH_MONTHLY_GROWTH_SQL = with_loaded(f"""
SELECT branch_id, month_start, branch_name, region, transactions, total_amount, prev AS previous_total_amount,
       CASE WHEN prev IS NULL OR total_amount IS NULL THEN NULL
            ELSE {half_up_ratio_sql('(total_amount - prev) * 100', 'prev')} END AS growth_pct
FROM (SELECT *, lag(total_amount) OVER (PARTITION BY branch_id ORDER BY month_start) AS prev
      FROM (SELECT b.branch_id, CAST(date_trunc('month', f.transaction_date) AS DATE) AS month_start,
                   b.branch_name, b.region, count(*) AS transactions,
                   CAST(sum(f.amount) AS DECIMAL(38,2)) AS total_amount
            FROM fact f JOIN dim_branches b ON f.branch_id = b.branch_id
            WHERE f.transaction_date IS NOT NULL GROUP BY 1, 2, 3, 4))
""", fact=L.FACT_TRANSACTIONS_SQL, dim_branches=L.DIM_BRANCHES_SQL)

MONTHLY_ACTIVE_CUSTOMERS_BY_SEGMENT_SQL = with_loaded(f"""
SELECT CAST(date_trunc('month', f.transaction_date) AS DATE) AS month_start, c.segment,
       count(DISTINCT c.customer_id) AS active_customers, count(*) AS transactions,
       CAST(sum(f.amount) AS DECIMAL(38,2)) AS total_amount
{_JOIN_OWNER}
WHERE f.status = 'SUCCESS' AND f.transaction_date IS NOT NULL GROUP BY 1, 2
""", **_FAC)

CUSTOMER_RFM_SCORES_SQL = with_loaded(f"""
, rfm AS (
  SELECT c.customer_id, CAST(DATE '{DEFAULT_AS_OF.isoformat()}' - max(f.transaction_date) AS INTEGER)
           AS recency_days, count(*) AS frequency,
         CAST(coalesce(sum(f.amount), 0) AS DECIMAL(38,2)) AS monetary
  {_JOIN_OWNER}
  WHERE f.status = 'SUCCESS' AND f.transaction_date < DATE '{DEFAULT_AS_OF.isoformat()}'
  GROUP BY 1
)
SELECT customer_id, recency_days, frequency, monetary,
  CAST(1 + floor(5 * (SELECT count(*) FROM rfm r2 WHERE r2.recency_days > r.recency_days)
                 / (SELECT count(*) FROM rfm)) AS INTEGER) AS r_score,
  CAST(1 + floor(5 * (SELECT count(*) FROM rfm r2 WHERE r2.frequency < r.frequency)
                 / (SELECT count(*) FROM rfm)) AS INTEGER) AS f_score,
  CAST(1 + floor(5 * (SELECT count(*) FROM rfm r2 WHERE r2.monetary < r.monetary)
                 / (SELECT count(*) FROM rfm)) AS INTEGER) AS m_score
FROM rfm r
""", **_FAC)

HIGH_VALUE_DAILY_SUMMARY_SQL = with_loaded(f"""
SELECT transaction_date, count(*) AS transactions, count(*) FILTER (WHERE is_high_value_trx) AS high_value_transactions,
       CAST(coalesce(sum(amount) FILTER (WHERE is_high_value_trx), 0) AS DECIMAL(38,2)) AS high_value_amount,
       {half_up_ratio_sql('count(*) FILTER (WHERE is_high_value_trx) * 100', 'count(*)')} AS high_value_pct
FROM fact WHERE transaction_date IS NOT NULL GROUP BY 1
""", **_F)

CHURN_RATE_BY_SEGMENT_SQL = with_loaded(f"""
SELECT geography, age_group, count(*) AS customers, count(*) FILTER (WHERE exited) AS exited_customers,
       {half_up_ratio_sql('count(*) FILTER (WHERE exited) * 100', 'count(exited)')} AS exit_rate_pct
FROM churn_clean GROUP BY 1, 2
""", churn_clean=L.CHURN_CLEAN_SQL)

CHURN_ROLLUP_SQL = with_loaded(f"""
SELECT CAST(3 - bit_count(CAST(GROUPING(geography, gender, age_group) AS INTEGER)) AS INTEGER)
         AS grouping_level,
       geography, gender, age_group, count(*) AS customers, count(*) FILTER (WHERE exited) AS exited_customers,
       {half_up_ratio_sql('count(*) FILTER (WHERE exited) * 100', 'count(exited)')} AS exit_rate_pct
FROM churn_clean GROUP BY ROLLUP (geography, gender, age_group)
""", churn_clean=L.CHURN_CLEAN_SQL)

CUSTOMER_360_PROFILE_SQL = with_loaded("""
, acc AS (
  SELECT a.customer_id, count(*) AS accounts, count(*) FILTER (WHERE a.status = 'ACTIVE') AS active_accounts
  FROM dim_accounts a GROUP BY 1
), act AS (
  SELECT a.customer_id, count(*) AS transactions, CAST(sum(f.amount) AS DECIMAL(38,2)) AS total_value,
         max(f.transaction_date) AS last_transaction_date,
         count(*) FILTER (WHERE l.is_fraud) AS confirmed_fraud
  FROM fact f JOIN dim_accounts a ON f.account_id = a.account_id
  LEFT JOIN dim_fraud_labels l ON l.transaction_id = f.transaction_id
  GROUP BY 1
)
SELECT c.customer_id, c.full_name, c.segment, CAST(coalesce(acc.accounts, 0) AS BIGINT) AS accounts,
       CAST(coalesce(acc.active_accounts, 0) AS BIGINT) AS active_accounts,
       CAST(coalesce(act.transactions, 0) AS BIGINT) AS transactions, act.total_value,
       act.last_transaction_date, CAST(coalesce(act.confirmed_fraud, 0) AS BIGINT) AS confirmed_fraud
FROM dim_customers c LEFT JOIN acc ON acc.customer_id = c.customer_id
LEFT JOIN act ON act.customer_id = c.customer_id
""", **_FAC, dim_fraud_labels=L.DIM_FRAUD_LABELS_SQL)

PENDING_TRANSACTION_AGING_SQL = with_loaded(f"""
SELECT branch_id, CASE WHEN age <= 7 THEN '0-7' WHEN age <= 30 THEN '8-30' WHEN age <= 90 THEN '31-90'
                       ELSE '>90' END AS age_bucket,
       count(*) AS pending_transactions, CAST(sum(amount) AS DECIMAL(38,2)) AS pending_amount,
       min(transaction_date) AS oldest_date
FROM (SELECT *, DATE '{DEFAULT_AS_OF.isoformat()}' - transaction_date AS age FROM fact
      WHERE status = 'PENDING' AND transaction_date IS NOT NULL)
GROUP BY 1, 2
""", **_F)

BRANCH_CUSTOMER_BASE_SQL = with_loaded(f"""
SELECT b.region, b.branch_id, b.branch_name, count(*) AS customers,
       count(*) FILTER (WHERE c.is_active) AS active_customers,
       {half_up_ratio_sql('sum(c.credit_score)', 'count(c.credit_score)')} AS avg_credit_score
FROM dim_customers c JOIN dim_branches b ON c.branch_id = b.branch_id GROUP BY 1, 2, 3
""", dim_customers=L.DIM_CUSTOMERS_SQL, dim_branches=L.DIM_BRANCHES_SQL)

DIGITAL_ADOPTION_BY_SEGMENT_SQL = with_loaded(f"""
SELECT CAST(date_trunc('month', f.transaction_date) AS DATE) AS month_start, c.segment,
       count(*) AS transactions, count(*) FILTER (WHERE ch.is_digital) AS digital_transactions,
       {half_up_ratio_sql('count(*) FILTER (WHERE ch.is_digital) * 100', 'count(*)')} AS digital_pct,
       count(DISTINCT c.customer_id) FILTER (WHERE ch.is_digital) AS digital_customers
{_JOIN_OWNER} JOIN dim_channels ch ON f.channel_id = ch.channel_id
WHERE f.transaction_date IS NOT NULL GROUP BY 1, 2
""", **_FAC, dim_channels=L.DIM_CHANNELS_SQL)

PRODUCT_CROSS_HOLDING_SQL = with_loaded("""
SELECT holding, count(*) AS customers, CAST(sum(n) AS BIGINT) AS accounts
FROM (SELECT customer_id,
             coalesce(array_to_string(list_sort(list_distinct(list(account_type))), '+'), '') AS holding,
             count(*) AS n
      FROM dim_accounts WHERE customer_id IS NOT NULL GROUP BY 1)
GROUP BY 1
""", dim_accounts=L.DIM_ACCOUNTS_SQL)

SEGMENT_CREDIT_SALARY_MATRIX_SQL = with_loaded("""
SELECT credit_score_segment, salary_segment, count(*) AS customers, count(*) FILTER (WHERE is_active) AS active_customers
FROM dim_customers GROUP BY 1, 2
""", dim_customers=L.DIM_CUSTOMERS_SQL)

INTEREST_SEGMENT_SUMMARY_SQL = with_loaded(f"""
SELECT account_type, interest_segment, count(*) AS accounts,
       {half_up_ratio_sql('sum(interest_rate)', 'count(interest_rate)')} AS avg_interest_rate,
       count(*) FILTER (WHERE status = 'CLOSED') AS closed_accounts,
       {half_up_ratio_sql('sum(account_age_years)', 'count(account_age_years)')} AS avg_account_age_years
FROM dim_accounts GROUP BY 1, 2
""", dim_accounts=L.DIM_ACCOUNTS_SQL)

_TYPE_COLS = ",\n       ".join(
    f"count(*) FILTER (WHERE upper(f.transaction_type) = '{t}') AS {t.lower()}" for t in R.TRANSACTION_TYPES)
TRANSACTION_TYPE_MIX_BY_SEGMENT_SQL = with_loaded(f"""
SELECT c.segment, {_TYPE_COLS},
       count(*) FILTER (WHERE upper(f.transaction_type) IS NULL OR upper(f.transaction_type) NOT IN
                ({', '.join("'" + t + "'" for t in R.TRANSACTION_TYPES)})) AS other_types,
       count(*) AS total
{_JOIN_OWNER} GROUP BY 1
""", **_FAC)

FIRST_TRANSACTION_LAG_SQL = with_loaded(f"""
SELECT c.customer_id, c.registration_date, min(f.transaction_date) AS first_transaction_date,
       CAST(min(f.transaction_date) - c.registration_date AS INTEGER) AS days_to_first
{_JOIN_OWNER} WHERE f.transaction_date IS NOT NULL GROUP BY 1, 2
""", **_FAC)

HEAVY_HITTER_ACCOUNTS_SQL = with_loaded("""
SELECT account_id, count(*) AS approx_transactions,
       count(*) * 100.0 / (SELECT count(*) FROM fact) AS share_pct
FROM fact WHERE account_id IS NOT NULL GROUP BY 1
HAVING count(*) >= 0.01 * (SELECT count(*) FROM fact)
""", **_F)
