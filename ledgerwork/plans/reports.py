"""The bank's standard reports over the loaded warehouse tables.

Reports join the fact to its dimensions with inner equi-joins, so facts with
a missing or unknown key drop out. Wherever a report groups by an attribute
reached through a join, the fact is first aggregated by the join key: the
join then sees one row per key instead of one row per transaction, which
keeps a hot account or branch from skewing the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwork.functions import calendar as cal
from ledgerwork.functions.columns import half_up_ratio, half_up_ratio_sql
from ledgerwork.plans import loads as L
from ledgerwork.plans.sqltext import with_loaded

PERIOD_TYPES = ("DAY", "WEEK", "MONTH")


def account_totals(fact: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Per account (and extra keys): rows, sum and non-NULL count of amounts."""
    return (fact.groupBy("account_id", *keys)
                .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount_sum"),
                     F.count("amount").alias("amount_n")))


def with_owner(per_account: DataFrame, accounts: DataFrame, customers: DataFrame,
               customer_cols: tuple[str, ...]) -> DataFrame:
    """Attach the account's customer: fact -> account -> account's customer."""
    owners = accounts.select("account_id", "customer_id")
    cust = customers.select("customer_id", *customer_cols)
    return per_account.join(owners, "account_id").join(cust, "customer_id")


# -- R1 / R2 ---------------------------------------------------------------

def mart_transaction_analytics(fact: DataFrame) -> DataFrame:
    """Day, ISO-week and month totals with status counts and growth.

    The fact is scanned once: days are aggregated first and their sums and
    non-NULL counts are rolled up to weeks and months, so averages are never
    averaged. The growth window then sees one row per period.
    """
    daily = (fact.where(F.col("transaction_date").isNotNull())
             .groupBy("transaction_date")
             .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("s"),
                  F.count("amount").alias("c"),
                  F.count_if(F.col("status") == "SUCCESS").alias("ok"),
                  F.count_if(F.col("status") == "FAILED").alias("failed"),
                  F.count_if(F.col("status") == "PENDING").alias("pending")))
    d = F.col("transaction_date")
    grains = F.explode(F.array(
        F.struct(F.lit("DAY").alias("t"), d.alias("p")),
        F.struct(F.lit("WEEK").alias("t"), cal.week_start(d).alias("p")),
        F.struct(F.lit("MONTH").alias("t"), cal.month_start(d).alias("p")),
    ))
    periods = (daily.select(grains.alias("g"), "n", "s", "c", "ok", "failed", "pending")
               .groupBy(F.col("g.t").alias("period_type"), F.col("g.p").alias("period_start_date"))
               .agg(F.sum("n").alias("total_transactions"),
                    F.sum("s").cast("decimal(38,2)").alias("total_amount"),
                    F.sum("c").alias("amount_n"),
                    F.sum("ok").alias("success_transactions"),
                    F.sum("failed").alias("failed_transactions"),
                    F.sum("pending").alias("pending_transactions")))
    w = Window.partitionBy("period_type").orderBy("period_start_date")
    prev = F.lag("total_amount").over(w)
    return (periods.withColumn("previous_total_amount", prev)
            .select(
                "period_type", "period_start_date",
                F.col("total_transactions").cast("bigint").alias("total_transactions"),
                "total_amount",
                half_up_ratio(F.col("total_amount"), F.col("amount_n")).alias("avg_transaction_amount"),
                F.col("success_transactions").cast("bigint").alias("success_transactions"),
                F.col("failed_transactions").cast("bigint").alias("failed_transactions"),
                F.col("pending_transactions").cast("bigint").alias("pending_transactions"),
                "previous_total_amount",
                half_up_ratio((F.col("total_amount") - F.col("previous_total_amount")) * 100,
                              F.col("previous_total_amount")).alias("growth_amount_pct")))


def period_priority(c: F.Column) -> F.Column:
    return F.when(c == "DAY", 1).when(c == "WEEK", 2).when(c == "MONTH", 3).otherwise(4)


def transaction_analytics_report(mart: DataFrame) -> DataFrame:
    """The mart ordered DAY, WEEK, MONTH, other types, then by start date."""
    return mart.orderBy(period_priority(F.col("period_type")), "period_type",
                        "period_start_date")


# -- R3 / R4 ---------------------------------------------------------------

def top_customers_by_value(fact: DataFrame, accounts: DataFrame, customers: DataFrame,
                           k: int = 10) -> DataFrame:
    """The k customers of highest total value, reached through their accounts.

    The limit is taken before ranking, so only k rows ever meet in one task;
    ranks are unchanged because a rank depends only on the rows ahead of it.
    Ties at the k-th place keep the lowest customer ids.
    """
    per_acct = account_totals(fact.select("account_id", "amount"))
    per_cust = (with_owner(per_acct, accounts, customers, ("full_name", "segment"))
                .groupBy("customer_id", "full_name", "segment")
                .agg(F.sum("n").cast("bigint").alias("transaction_frequency"),
                     F.sum("amount_sum").cast("decimal(38,2)").alias("total_transaction_value")))
    top = per_cust.orderBy(F.col("total_transaction_value").desc_nulls_first(),
                           F.col("customer_id").asc()).limit(k)
    w = Window.orderBy(F.col("total_transaction_value").desc_nulls_first())
    return (top.withColumn("rank_by_value", F.rank().over(w).cast("bigint"))
               .orderBy("rank_by_value", "customer_id"))


def segment_distribution(fact: DataFrame, accounts: DataFrame, customers: DataFrame) -> DataFrame:
    """Customers, volume, value and mean ticket per customer segment."""
    per_acct = account_totals(fact.select("account_id", "amount"))
    j = with_owner(per_acct, accounts, customers, ("segment",))
    agg = j.groupBy("segment").agg(
        F.count_distinct("customer_id").alias("total_customers"),
        F.sum("n").cast("bigint").alias("total_volume"),
        F.sum("amount_sum").cast("decimal(38,2)").alias("total_value"),
        F.sum("amount_n").alias("amount_n"))
    return (agg.select("segment", "total_customers", "total_volume", "total_value",
                       half_up_ratio(F.col("total_value"), F.col("amount_n"))
                       .alias("average_ticket_size"))
               .orderBy(F.col("total_value").desc_nulls_first(), F.col("segment").asc_nulls_last()))


# -- R5 --------------------------------------------------------------------

def top_branch_per_region(fact: DataFrame, branches: DataFrame) -> DataFrame:
    """Each region's branch of highest value, ties included; NULL totals rank first."""
    per_branch = (fact.groupBy("branch_id")
                  .agg(F.count(F.lit(1)).alias("total_volume"),
                       F.sum("amount").cast("decimal(38,2)").alias("total_value")))
    dim = branches.select("branch_id", "branch_name", "region")
    j = per_branch.join(dim, "branch_id")
    w = Window.partitionBy("region").orderBy(F.col("total_value").desc_nulls_first())
    return (j.withColumn("rk", F.rank().over(w)).where(F.col("rk") == 1)
             .select("region", "branch_name", F.col("total_volume").cast("bigint"), "total_value")
             .orderBy(F.col("total_value").desc_nulls_first(), "region", "branch_name"))


# -- R6 --------------------------------------------------------------------

def channel_monthly_share(fact: DataFrame, channels: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per month and channel: volume, value and share of the month's volume."""
    per_day = (fact.groupBy("transaction_date", "channel_id")
               .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("s")))
    ch = channels.select("channel_id", "channel_name", "channel_classification")
    # The calendar has one row per day of its range: a proven size bound.
    days = F.broadcast(calendar.select(F.col("full_date").alias("transaction_date"),
                                       "year", "month", "month_name"))
    j = per_day.join(ch, "channel_id").join(days, "transaction_date")
    g = (j.groupBy("year", "month", "month_name", "channel_name", "channel_classification")
          .agg(F.sum("n").cast("bigint").alias("volume"),
               F.sum("s").cast("decimal(38,2)").alias("value")))
    month_total = F.sum("volume").over(Window.partitionBy("year", "month"))
    return (g.withColumn("volume_share_percentage", half_up_ratio(F.col("volume") * 100, month_total))
             .orderBy("year", "month", F.col("volume").desc(), "channel_name",
                      "channel_classification")
             .select("year", "month_name", "channel_name", "channel_classification", "volume",
                     "value", "volume_share_percentage"))


# -- R7 --------------------------------------------------------------------

def product_performance(fact: DataFrame, accounts: DataFrame,
                        by_currency: bool = False) -> DataFrame:
    """Volume, value and mean balance after transaction per account type and product."""
    per_acct = (fact.groupBy("account_id")
                .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("s"),
                     F.sum("balance_after").alias("b"), F.count("balance_after").alias("bn")))
    keys = ["account_type", "product_name"] + (["currency"] if by_currency else [])
    j = per_acct.join(accounts.select("account_id", *keys), "account_id")
    g = j.groupBy(*keys).agg(
        F.sum("n").cast("bigint").alias("total_transaction_volume"),
        F.sum("s").cast("decimal(38,2)").alias("total_transaction_value"),
        F.sum("b").cast("decimal(38,2)").alias("b"), F.sum("bn").alias("bn"))
    return (g.select(*keys, "total_transaction_volume", "total_transaction_value",
                     half_up_ratio(F.col("b"), F.col("bn")).alias("average_retained_balance"))
             .orderBy(F.col("total_transaction_value").desc_nulls_first(),
                      *[F.col(k).asc_nulls_last() for k in keys]))


# -- R8 --------------------------------------------------------------------

def failed_attempt_bursts(fact: DataFrame, accounts: DataFrame, customers: DataFrame,
                          n: int = 5) -> DataFrame:
    """Customers with at least n failed transactions on one date, all accounts together."""
    failed = (fact.where(F.upper(F.col("status")) == "FAILED")
              .groupBy("account_id", "transaction_date").agg(F.count(F.lit(1)).alias("n")))
    j = with_owner(failed, accounts, customers, ("full_name",))
    return (j.groupBy("transaction_date", "customer_id", "full_name")
             .agg(F.sum("n").cast("bigint").alias("total_failed_attempts"))
             .where(F.col("total_failed_attempts") >= n)
             .orderBy(F.col("total_failed_attempts").desc(), "transaction_date", "customer_id"))


# ---------------------------------------------------------------------------
# Reference statements in DuckDB SQL over the raw extracts.

_FACT = {"fact": L.FACT_TRANSACTIONS_SQL}
_FAC = {"fact": L.FACT_TRANSACTIONS_SQL, "dim_accounts": L.DIM_ACCOUNTS_SQL,
        "dim_customers": L.DIM_CUSTOMERS_SQL}

_MART_BODY = f"""
, base AS (SELECT * FROM fact WHERE transaction_date IS NOT NULL),
g AS (
  SELECT t AS period_type, p AS period_start_date, count(*) AS n, sum(amount) AS s,
         count(amount) AS c, count(*) FILTER (WHERE status = 'SUCCESS') AS ok,
         count(*) FILTER (WHERE status = 'FAILED') AS failed, count(*) FILTER (WHERE status = 'PENDING') AS pending
  FROM (SELECT 'DAY' AS t, transaction_date AS p, * FROM base
        UNION ALL SELECT 'WEEK', CAST(date_trunc('week', transaction_date) AS DATE), * FROM base
        UNION ALL SELECT 'MONTH', CAST(date_trunc('month', transaction_date) AS DATE), * FROM base)
  GROUP BY 1, 2
), w AS (
  SELECT *, lag(s) OVER (PARTITION BY period_type ORDER BY period_start_date) AS prev FROM g
)
SELECT period_type, period_start_date, CAST(n AS BIGINT) AS total_transactions,
       CAST(s AS DECIMAL(38,2)) AS total_amount,
       {half_up_ratio_sql('s', 'c')} AS avg_transaction_amount,
       CAST(ok AS BIGINT) AS success_transactions, CAST(failed AS BIGINT) AS failed_transactions,
       CAST(pending AS BIGINT) AS pending_transactions,
       CAST(prev AS DECIMAL(38,2)) AS previous_total_amount,
       CASE WHEN prev IS NULL OR s IS NULL THEN NULL ELSE {half_up_ratio_sql('(s - prev) * 100', 'prev')} END
         AS growth_amount_pct
FROM w
"""

MART_TRANSACTION_ANALYTICS_SQL = with_loaded(_MART_BODY, **_FACT)

TRANSACTION_ANALYTICS_REPORT_SQL = (
    f"SELECT * FROM ({MART_TRANSACTION_ANALYTICS_SQL}) ORDER BY CASE period_type WHEN 'DAY' THEN 1 "
    f"WHEN 'WEEK' THEN 2 WHEN 'MONTH' THEN 3 ELSE 4 END, period_type, period_start_date")

TOP_CUSTOMERS_BY_VALUE_SQL = with_loaded("""
, per AS (
  SELECT c.customer_id, c.full_name, c.segment, count(*) AS transaction_frequency,
         CAST(sum(f.amount) AS DECIMAL(38,2)) AS total_transaction_value
  FROM fact f JOIN dim_accounts a ON f.account_id = a.account_id
  JOIN dim_customers c ON a.customer_id = c.customer_id
  GROUP BY 1, 2, 3
), top AS (
  SELECT * FROM per ORDER BY total_transaction_value DESC NULLS FIRST, customer_id LIMIT 10
)
SELECT customer_id, full_name, segment, CAST(transaction_frequency AS BIGINT) AS transaction_frequency,
       total_transaction_value,
       CAST(rank() OVER (ORDER BY total_transaction_value DESC NULLS FIRST) AS BIGINT) AS rank_by_value
FROM top ORDER BY rank_by_value, customer_id
""", **_FAC)

SEGMENT_DISTRIBUTION_SQL = with_loaded(f"""
SELECT c.segment, CAST(count(DISTINCT c.customer_id) AS BIGINT) AS total_customers,
       CAST(count(*) AS BIGINT) AS total_volume, CAST(sum(f.amount) AS DECIMAL(38,2)) AS total_value,
       {half_up_ratio_sql('sum(f.amount)', 'count(f.amount)')} AS average_ticket_size
FROM fact f JOIN dim_accounts a ON f.account_id = a.account_id
JOIN dim_customers c ON a.customer_id = c.customer_id
GROUP BY 1 ORDER BY total_value DESC NULLS FIRST, c.segment
""", **_FAC)

TOP_BRANCH_PER_REGION_SQL = with_loaded("""
SELECT region, branch_name, total_volume, total_value FROM (
  SELECT b.region, b.branch_id, b.branch_name, CAST(count(*) AS BIGINT) AS total_volume,
         CAST(sum(f.amount) AS DECIMAL(38,2)) AS total_value,
         rank() OVER (PARTITION BY b.region ORDER BY sum(f.amount) DESC NULLS FIRST) AS rk
  FROM fact f JOIN dim_branches b ON f.branch_id = b.branch_id
  GROUP BY b.region, b.branch_id, b.branch_name)
WHERE rk = 1 ORDER BY total_value DESC NULLS FIRST, region, branch_name
""", fact=L.FACT_TRANSACTIONS_SQL, dim_branches=L.DIM_BRANCHES_SQL)

CHANNEL_MONTHLY_SHARE_SQL = with_loaded(f"""
SELECT year, month_name, channel_name, channel_classification, volume, value,
       {half_up_ratio_sql('volume * 100', 'sum(volume) OVER (PARTITION BY year, month)')}
         AS volume_share_percentage
FROM (
  SELECT d.year, d.month, d.month_name, ch.channel_name, ch.channel_classification,
         CAST(count(*) AS BIGINT) AS volume, CAST(sum(f.amount) AS DECIMAL(38,2)) AS value
  FROM fact f JOIN dim_channels ch ON f.channel_id = ch.channel_id
  JOIN dim_date d ON f.transaction_date = d.full_date
  GROUP BY 1, 2, 3, 4, 5)
ORDER BY year, month, volume DESC, channel_name, channel_classification
""", fact=L.FACT_TRANSACTIONS_SQL, dim_channels=L.DIM_CHANNELS_SQL, dim_date=L.DIM_DATE_SQL)


def _product_sql(by_currency: bool) -> str:
    keys = "a.account_type, a.product_name" + (", a.currency" if by_currency else "")
    n = 3 if by_currency else 2
    order = ", ".join(f"{k.strip()} NULLS LAST" for k in keys.split(","))
    return with_loaded(f"""
SELECT {keys}, CAST(count(*) AS BIGINT) AS total_transaction_volume,
       CAST(sum(f.amount) AS DECIMAL(38,2)) AS total_transaction_value,
       {half_up_ratio_sql('sum(f.balance_after)', 'count(f.balance_after)')} AS average_retained_balance
FROM fact f JOIN dim_accounts a ON f.account_id = a.account_id
GROUP BY {', '.join(str(i) for i in range(1, n + 1))}
ORDER BY total_transaction_value DESC NULLS FIRST, {order}
""", fact=L.FACT_TRANSACTIONS_SQL, dim_accounts=L.DIM_ACCOUNTS_SQL)


PRODUCT_PERFORMANCE_SQL = _product_sql(False)
CURRENCY_PRODUCT_PERFORMANCE_SQL = _product_sql(True)

FAILED_ATTEMPT_BURSTS_SQL = with_loaded("""
SELECT f.transaction_date, c.customer_id, c.full_name, CAST(count(*) AS BIGINT) AS total_failed_attempts
FROM fact f JOIN dim_accounts a ON f.account_id = a.account_id
JOIN dim_customers c ON a.customer_id = c.customer_id
WHERE upper(f.status) = 'FAILED'
GROUP BY 1, 2, 3 HAVING count(*) >= 5
ORDER BY total_failed_attempts DESC, f.transaction_date, c.customer_id
""", **_FAC)
