"""Account monitoring and fraud analytics over the loaded fact.

Per-account timelines (running balances, velocity, sessions) range-partition
by account and time through ``ledgerwork.operators.timeline``, so an account
that carries a large share of all transactions is split over many tasks. Per-account statistics are aggregated first and joined back.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwork.functions import calendar as cal
from ledgerwork.functions import rules as R
from ledgerwork.functions.columns import date_literal, half_up_ratio, half_up_ratio_sql
from ledgerwork.operators.timeline import running_sum, sessions, trailing_count
from ledgerwork.plans import loads as L
from ledgerwork.plans.reports import with_owner
from ledgerwork.plans.sqltext import with_loaded
from ledgerwork.settings import DEFAULT_AS_OF


def _dec(c: F.Column) -> F.Column:
    return c.cast("decimal(38,2)")


def _zero_sum(c: F.Column) -> F.Column:
    return _dec(F.coalesce(F.sum(c), F.lit(0)))


def account_daily_net_flow(fact: DataFrame) -> DataFrame:
    """Money in, money out and net flow per account and day, successful facts only."""
    out = R.is_outgoing(F.col("transaction_type"))
    g = (fact.where((F.col("status") == "SUCCESS") & F.col("account_id").isNotNull()
                    & F.col("transaction_date").isNotNull())
         .groupBy("account_id", "transaction_date")
         .agg(F.count(F.lit(1)).alias("transactions"),
              _zero_sum(F.when(~out, F.col("amount"))).alias("inflow"),
              _zero_sum(F.when(out, F.col("amount"))).alias("outflow")))
    return g.withColumn("net_flow", _dec(F.col("inflow") - F.col("outflow")))


def account_running_balance(fact: DataFrame) -> DataFrame:
    """Running signed movement of each account in posting order (time, then id)."""
    base = (fact.where((F.col("status") == "SUCCESS") & F.col("account_id").isNotNull()
                       & F.col("transaction_at").isNotNull() & F.col("amount").isNotNull())
            .select("transaction_id", "account_id", "transaction_at",
                    R.signed_amount(F.col("transaction_type"), F.col("amount"))
                    .cast("decimal(18,2)").alias("signed_amount")))
    r = running_sum(base, "account_id", ["transaction_at", "transaction_id"], "signed_amount",
                    "running_net")
    return r.select("transaction_id", "account_id", "transaction_at", "signed_amount",
                    _dec(F.col("running_net")).alias("running_net"))


def account_end_of_day_balance(fact: DataFrame) -> DataFrame:
    """Opening and closing balance per account and day, balances as stored."""
    g = (fact.where((F.col("status") == "SUCCESS") & F.col("account_id").isNotNull()
                    & F.col("transaction_date").isNotNull() & F.col("transaction_at").isNotNull())
         .groupBy("account_id", "transaction_date")
         .agg(F.count(F.lit(1)).alias("transactions"),
              F.min(F.struct("transaction_at", "transaction_id", "balance_before")).alias("o"),
              F.max(F.struct("transaction_at", "transaction_id", "balance_after")).alias("c")))
    return g.select("account_id", "transaction_date", "transactions",
                    F.col("o.balance_before").alias("opening_balance"),
                    F.col("c.balance_after").alias("closing_balance"))


def account_monthly_statement(fact: DataFrame) -> DataFrame:
    """A statement line per account and month from its successful transactions.

    Opening balance is the balance before the month's first transaction and
    closing balance the balance after its last (by posting time, then id),
    as stored; money in and out are summed by the sign of the type.
    """
    out = R.is_outgoing(F.col("transaction_type"))
    g = (fact.where((F.col("status") == "SUCCESS") & F.col("account_id").isNotNull()
                    & F.col("transaction_date").isNotNull() & F.col("transaction_at").isNotNull())
         .groupBy("account_id", cal.month_start(F.col("transaction_date")).alias("month_start"))
         .agg(F.count(F.lit(1)).alias("transactions"),
              _zero_sum(F.when(~out, F.col("amount"))).alias("money_in"),
              _zero_sum(F.when(out, F.col("amount"))).alias("money_out"),
              F.min(F.struct("transaction_at", "transaction_id", "balance_before")).alias("o"),
              F.max(F.struct("transaction_at", "transaction_id", "balance_after")).alias("c")))
    return g.select("account_id", "month_start", "transactions",
                    F.col("o.balance_before").alias("opening_balance"), "money_in", "money_out",
                    F.col("c.balance_after").alias("closing_balance"))


def branch_cash_position(fact: DataFrame) -> DataFrame:
    """Cash handled per branch and day: deposits in, withdrawals out, the net.

    Successful cash transactions of the branch named on the fact, orphan
    branch ids kept, so a branch's daily cash needs can be planned.
    """
    cash = fact.where((F.col("status") == "SUCCESS") & F.col("transaction_date").isNotNull()
                      & F.col("transaction_type").isin("SETOR_TUNAI", "TARIK_TUNAI"))
    g = (cash.groupBy("branch_id", "transaction_date")
         .agg(F.count(F.lit(1)).alias("cash_transactions"),
              _zero_sum(F.when(F.col("transaction_type") == "SETOR_TUNAI", F.col("amount")))
              .alias("cash_in"),
              _zero_sum(F.when(F.col("transaction_type") == "TARIK_TUNAI", F.col("amount")))
              .alias("cash_out")))
    return g.withColumn("net_cash", _dec(F.col("cash_in") - F.col("cash_out")))


def cash_threshold_report(fact: DataFrame, accounts: DataFrame, customers: DataFrame,
                          threshold: int = 10_000_000) -> DataFrame:
    """Customer-days whose cash deposits plus withdrawals reach the threshold."""
    cash = fact.where((F.col("status") == "SUCCESS")
                      & F.col("transaction_type").isin("TARIK_TUNAI", "SETOR_TUNAI"))
    per = (cash.groupBy("account_id", "transaction_date")
           .agg(F.count(F.lit(1)).alias("n"),
                F.sum(F.when(F.col("transaction_type") == "SETOR_TUNAI", F.col("amount"))).alias("i"),
                F.sum(F.when(F.col("transaction_type") == "TARIK_TUNAI", F.col("amount"))).alias("o")))
    j = with_owner(per, accounts, customers, ("full_name",))
    g = (j.groupBy("customer_id", "transaction_date", "full_name")
         .agg(F.sum("n").cast("bigint").alias("transactions"),
              _zero_sum(F.col("i")).alias("cash_in"), _zero_sum(F.col("o")).alias("cash_out")))
    return (g.withColumn("cash_total", _dec(F.col("cash_in") + F.col("cash_out")))
             .where(F.col("cash_total") >= threshold))


def velocity_alerts(fact: DataFrame, window_minutes: int = 10, n: int = 5) -> DataFrame:
    """Facts that complete n or more facts of one account within the window."""
    base = (fact.where(F.col("account_id").isNotNull() & F.col("transaction_at").isNotNull())
            .select("transaction_id", "account_id", "transaction_at"))
    c = trailing_count(base, "account_id", "transaction_at", "transaction_id",
                       window_minutes * 60_000_000, "count_in_window")
    return c.where(F.col("count_in_window") >= n)


def digital_sessions(fact: DataFrame, channels: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions of digital-channel activity per account, split on idle gaps."""
    digital = channels.where(F.col("is_digital")).select("channel_id")
    base = (fact.where(F.col("account_id").isNotNull() & F.col("transaction_at").isNotNull())
            .select("transaction_id", "account_id", "channel_id", "transaction_at", "amount")
            .join(digital, "channel_id", "left_semi"))
    s = sessions(base, "account_id", "transaction_at", "transaction_id", gap_minutes * 60_000_000)
    return (s.groupBy("account_id", "session_start")
             .agg(F.max("transaction_at").alias("session_end"),
                  F.count(F.lit(1)).alias("transactions"),
                  _dec(F.sum("amount")).alias("total_amount")))


def amount_outliers_per_account(fact: DataFrame, min_facts: int = 10) -> DataFrame:
    """Facts more than three population standard deviations above their account's mean."""
    base = fact.where(F.col("account_id").isNotNull() & F.col("amount").isNotNull()) \
        .select("transaction_id", "account_id", "amount")
    stats = (base.groupBy("account_id")
             .agg(F.count(F.lit(1)).alias("n"),
                  F.avg(F.col("amount").cast("double")).alias("account_mean"),
                  F.stddev_pop(F.col("amount").cast("double")).alias("account_stddev"))
             .where(F.col("n") >= min_facts).drop("n"))
    j = base.join(stats, "account_id")
    return j.where(F.col("amount") > F.col("account_mean") + 3 * F.col("account_stddev")) \
        .select("transaction_id", "account_id", "amount", "account_mean", "account_stddev")


def fraud_rate_by_channel_month(labels: DataFrame, fact: DataFrame,
                                channels: DataFrame) -> DataFrame:
    lab = labels.select("transaction_id", "is_fraud")
    f = (fact.where(F.col("transaction_date").isNotNull())
         .select("transaction_id", "channel_id", "transaction_date", "amount"))
    j = (f.join(lab, "transaction_id")
          .join(channels.select("channel_id", "channel_name"), "channel_id"))
    g = (j.groupBy(cal.month_start(F.col("transaction_date")).alias("month_start"), "channel_name")
         .agg(F.count(F.lit(1)).alias("labelled"), F.count_if(F.col("is_fraud")).alias("fraud"),
              _zero_sum(F.when(F.col("is_fraud"), F.col("amount"))).alias("fraud_amount")))
    return g.select("month_start", "channel_name", "labelled", "fraud",
                    half_up_ratio(F.col("fraud") * 100, F.col("labelled")).alias("fraud_pct"),
                    "fraud_amount")


def fraud_risk_level_summary(labels: DataFrame) -> DataFrame:
    g = labels.groupBy("fraud_risk_level", "fraud_type").agg(
        F.count(F.lit(1)).alias("labels"), F.count_if(F.col("is_fraud")).alias("confirmed"),
        F.sum("fraud_score").alias("s"), F.count("fraud_score").alias("c"))
    return g.select("fraud_risk_level", "fraud_type", "labels", "confirmed",
                    half_up_ratio(F.col("s"), F.col("c"), 4).alias("avg_score"))


def dormant_account_activity(fact: DataFrame, accounts: DataFrame) -> DataFrame:
    per = (fact.where(F.col("status") == "SUCCESS").groupBy("account_id")
           .agg(F.count(F.lit(1)).alias("transactions"), _dec(F.sum("amount")).alias("total_amount"),
                F.min("transaction_date").alias("first_transaction_date"),
                F.max("transaction_date").alias("last_transaction_date")))
    acc = accounts.where(F.col("status").isin("DORMANT", "CLOSED")).select("account_id", "status")
    return per.join(acc, "account_id").select(
        "account_id", "status", "transactions", "total_amount", "first_transaction_date",
        "last_transaction_date")


def inactive_active_accounts(accounts: DataFrame, fact: DataFrame,
                             as_of: _dt.date | str = DEFAULT_AS_OF, days: int = 180) -> DataFrame:
    """ACTIVE accounts without a successful fact in the ``days`` before ``as_of``."""
    asof = date_literal(as_of)
    last = (fact.where((F.col("status") == "SUCCESS") & (F.col("transaction_date") < asof))
            .groupBy("account_id").agg(F.max("transaction_date").alias("last_success_date")))
    j = (accounts.where(F.col("status") == "ACTIVE").select("account_id", "customer_id")
         .join(last, "account_id", "left"))
    since = F.date_sub(asof, days)
    return (j.where(F.col("last_success_date").isNull() | (F.col("last_success_date") < since))
             .select("account_id", "customer_id", "last_success_date",
                     F.datediff(asof, F.col("last_success_date")).alias("days_inactive")))


# Sampling fractions per status; other statuses are never sampled.
DEFAULT_FRACTIONS = {"SUCCESS": 0.01, "FAILED": 0.05, "PENDING": 0.05}


def stratified_sample_transactions(fact: DataFrame, fractions: dict[str, float] | None = None,
                                   seed: int = 42) -> DataFrame:
    """Keep each fact independently with its status's fraction.

    The draw is a hash of (seed, transaction_id), so the same seed keeps the
    same rows whatever the partitioning or the number of executors.
    """
    fractions = fractions or DEFAULT_FRACTIONS
    frac = F.lit(0.0)
    for status, f in fractions.items():
        frac = F.when(F.col("status") == status, F.lit(f)).otherwise(frac)
    u = F.pmod(F.xxhash64(F.lit(seed), F.col("transaction_id")), F.lit(1 << 53)) / F.lit(float(1 << 53))
    return (fact.where(u < frac)
            .select("transaction_id", "account_id", "transaction_date", "status", "amount"))


# ---------------------------------------------------------------------------
# Reference statements in DuckDB SQL over the raw extracts.

_F = {"fact": L.FACT_TRANSACTIONS_SQL}
_FAC = {"fact": L.FACT_TRANSACTIONS_SQL, "dim_accounts": L.DIM_ACCOUNTS_SQL,
        "dim_customers": L.DIM_CUSTOMERS_SQL}
_OUT = "coalesce(transaction_type IN ('DEBIT', 'TRANSFER_OUT', 'TARIK_TUNAI', 'PEMBAYARAN'), false)"

ACCOUNT_DAILY_NET_FLOW_SQL = with_loaded(f"""
SELECT account_id, transaction_date, count(*) AS transactions,
       CAST(coalesce(sum(amount) FILTER (WHERE NOT {_OUT}), 0) AS DECIMAL(38,2)) AS inflow,
       CAST(coalesce(sum(amount) FILTER (WHERE {_OUT}), 0) AS DECIMAL(38,2)) AS outflow,
       CAST(coalesce(sum(amount) FILTER (WHERE NOT {_OUT}), 0)
            - coalesce(sum(amount) FILTER (WHERE {_OUT}), 0) AS DECIMAL(38,2)) AS net_flow
FROM fact WHERE status = 'SUCCESS' AND account_id IS NOT NULL AND transaction_date IS NOT NULL
GROUP BY 1, 2
""", **_F)

ACCOUNT_RUNNING_BALANCE_SQL = with_loaded(f"""
SELECT transaction_id, account_id, transaction_at,
       CAST(CASE WHEN {_OUT} THEN -amount ELSE amount END AS DECIMAL(18,2)) AS signed_amount,
       CAST(sum(CASE WHEN {_OUT} THEN -amount ELSE amount END) OVER (
            PARTITION BY account_id ORDER BY transaction_at, transaction_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS running_net
FROM fact WHERE status = 'SUCCESS' AND account_id IS NOT NULL AND transaction_at IS NOT NULL
  AND amount IS NOT NULL
""", **_F)

ACCOUNT_END_OF_DAY_BALANCE_SQL = with_loaded("""
SELECT account_id, transaction_date, count(*) AS transactions,
       first(balance_before ORDER BY transaction_at, transaction_id) AS opening_balance,
       last(balance_after ORDER BY transaction_at, transaction_id) AS closing_balance
FROM fact WHERE status = 'SUCCESS' AND account_id IS NOT NULL AND transaction_date IS NOT NULL
  AND transaction_at IS NOT NULL
GROUP BY 1, 2
""", **_F)

ACCOUNT_MONTHLY_STATEMENT_SQL = with_loaded(f"""
SELECT account_id, CAST(date_trunc('month', transaction_date) AS DATE) AS month_start,
       count(*) AS transactions,
       first(balance_before ORDER BY transaction_at, transaction_id) AS opening_balance,
       CAST(coalesce(sum(amount) FILTER (WHERE NOT {_OUT}), 0) AS DECIMAL(38,2)) AS money_in,
       CAST(coalesce(sum(amount) FILTER (WHERE {_OUT}), 0) AS DECIMAL(38,2)) AS money_out,
       last(balance_after ORDER BY transaction_at, transaction_id) AS closing_balance
FROM fact WHERE status = 'SUCCESS' AND account_id IS NOT NULL AND transaction_date IS NOT NULL
  AND transaction_at IS NOT NULL
GROUP BY 1, 2
""", **_F)

BRANCH_CASH_POSITION_SQL = with_loaded("""
SELECT branch_id, transaction_date, count(*) AS cash_transactions,
       CAST(coalesce(sum(amount) FILTER (WHERE transaction_type = 'SETOR_TUNAI'), 0) AS DECIMAL(38,2)) AS cash_in,
       CAST(coalesce(sum(amount) FILTER (WHERE transaction_type = 'TARIK_TUNAI'), 0) AS DECIMAL(38,2)) AS cash_out,
       CAST(coalesce(sum(amount) FILTER (WHERE transaction_type = 'SETOR_TUNAI'), 0)
            - coalesce(sum(amount) FILTER (WHERE transaction_type = 'TARIK_TUNAI'), 0) AS DECIMAL(38,2))
         AS net_cash
FROM fact WHERE status = 'SUCCESS' AND transaction_date IS NOT NULL
  AND transaction_type IN ('SETOR_TUNAI', 'TARIK_TUNAI')
GROUP BY 1, 2
""", **_F)

CASH_THRESHOLD_REPORT_SQL = with_loaded("""
SELECT * FROM (
  SELECT c.customer_id, f.transaction_date, c.full_name, count(*) AS transactions,
         CAST(coalesce(sum(f.amount) FILTER (WHERE f.transaction_type = 'SETOR_TUNAI'), 0) AS DECIMAL(38,2)) AS cash_in,
         CAST(coalesce(sum(f.amount) FILTER (WHERE f.transaction_type = 'TARIK_TUNAI'), 0) AS DECIMAL(38,2)) AS cash_out,
         CAST(coalesce(sum(f.amount), 0) AS DECIMAL(38,2)) AS cash_total
  FROM fact f JOIN dim_accounts a ON f.account_id = a.account_id
  JOIN dim_customers c ON a.customer_id = c.customer_id
  WHERE f.status = 'SUCCESS' AND f.transaction_type IN ('TARIK_TUNAI', 'SETOR_TUNAI')
  GROUP BY 1, 2, 3)
WHERE cash_total >= 10000000
""", **_FAC)

VELOCITY_ALERTS_SQL = with_loaded("""
SELECT * FROM (
  SELECT transaction_id, account_id, transaction_at,
         count(*) OVER (PARTITION BY account_id ORDER BY transaction_at
                        RANGE BETWEEN INTERVAL 10 MINUTE PRECEDING AND CURRENT ROW) AS count_in_window
  FROM fact WHERE account_id IS NOT NULL AND transaction_at IS NOT NULL)
WHERE count_in_window >= 5
""", **_F)

DIGITAL_SESSIONS_SQL = with_loaded("""
, d AS (
  SELECT f.account_id, f.transaction_id, f.transaction_at, f.amount
  FROM fact f JOIN dim_channels ch ON f.channel_id = ch.channel_id
  WHERE ch.is_digital AND f.account_id IS NOT NULL AND f.transaction_at IS NOT NULL
), s AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR transaction_at - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
              OVER (PARTITION BY account_id ORDER BY transaction_at, transaction_id
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM (SELECT *, lag(transaction_at) OVER (PARTITION BY account_id ORDER BY transaction_at,
                                            transaction_id) AS prev FROM d)
)
SELECT account_id, min(transaction_at) AS session_start, max(transaction_at) AS session_end,
       count(*) AS transactions, CAST(sum(amount) AS DECIMAL(38,2)) AS total_amount
FROM s GROUP BY account_id, sid
""", fact=L.FACT_TRANSACTIONS_SQL, dim_channels=L.DIM_CHANNELS_SQL)

AMOUNT_OUTLIERS_PER_ACCOUNT_SQL = with_loaded("""
SELECT transaction_id, account_id, amount, account_mean, account_stddev FROM (
  SELECT transaction_id, account_id, amount,
         avg(CAST(amount AS DOUBLE)) OVER (PARTITION BY account_id) AS account_mean,
         stddev_pop(CAST(amount AS DOUBLE)) OVER (PARTITION BY account_id) AS account_stddev,
         count(*) OVER (PARTITION BY account_id) AS n
  FROM fact WHERE account_id IS NOT NULL AND amount IS NOT NULL)
WHERE n >= 10 AND amount > account_mean + 3 * account_stddev
""", **_F)

FRAUD_RATE_BY_CHANNEL_MONTH_SQL = with_loaded(f"""
SELECT CAST(date_trunc('month', f.transaction_date) AS DATE) AS month_start, ch.channel_name,
       count(*) AS labelled, count(*) FILTER (WHERE l.is_fraud) AS fraud,
       {half_up_ratio_sql('count(*) FILTER (WHERE l.is_fraud) * 100', 'count(*)')} AS fraud_pct,
       CAST(coalesce(sum(f.amount) FILTER (WHERE l.is_fraud), 0) AS DECIMAL(38,2)) AS fraud_amount
FROM dim_fraud_labels l JOIN fact f ON l.transaction_id = f.transaction_id
JOIN dim_channels ch ON f.channel_id = ch.channel_id
WHERE f.transaction_date IS NOT NULL GROUP BY 1, 2
""", fact=L.FACT_TRANSACTIONS_SQL, dim_channels=L.DIM_CHANNELS_SQL,
    dim_fraud_labels=L.DIM_FRAUD_LABELS_SQL)

FRAUD_RISK_LEVEL_SUMMARY_SQL = with_loaded(f"""
SELECT fraud_risk_level, fraud_type, count(*) AS labels, count(*) FILTER (WHERE is_fraud) AS confirmed,
       {half_up_ratio_sql('sum(fraud_score)', 'count(fraud_score)', 4)} AS avg_score
FROM dim_fraud_labels GROUP BY 1, 2
""", dim_fraud_labels=L.DIM_FRAUD_LABELS_SQL)

DORMANT_ACCOUNT_ACTIVITY_SQL = with_loaded("""
SELECT a.account_id, a.status, count(*) AS transactions, CAST(sum(f.amount) AS DECIMAL(38,2)) AS total_amount,
       min(f.transaction_date) AS first_transaction_date, max(f.transaction_date) AS last_transaction_date
FROM fact f JOIN dim_accounts a ON f.account_id = a.account_id
WHERE f.status = 'SUCCESS' AND a.status IN ('DORMANT', 'CLOSED') GROUP BY 1, 2
""", fact=L.FACT_TRANSACTIONS_SQL, dim_accounts=L.DIM_ACCOUNTS_SQL)

INACTIVE_ACTIVE_ACCOUNTS_SQL = with_loaded(f"""
SELECT account_id, customer_id, last_success_date,
       CAST(DATE '{DEFAULT_AS_OF.isoformat()}' - last_success_date AS INTEGER) AS days_inactive
FROM (SELECT a.account_id, a.customer_id,
             (SELECT max(f.transaction_date) FROM fact f WHERE f.account_id = a.account_id
               AND f.status = 'SUCCESS' AND f.transaction_date < DATE '{DEFAULT_AS_OF.isoformat()}')
               AS last_success_date
      FROM dim_accounts a WHERE a.status = 'ACTIVE')
WHERE last_success_date IS NULL
   OR last_success_date < DATE '{DEFAULT_AS_OF.isoformat()}' - INTERVAL 180 DAY
""", fact=L.FACT_TRANSACTIONS_SQL, dim_accounts=L.DIM_ACCOUNTS_SQL)
