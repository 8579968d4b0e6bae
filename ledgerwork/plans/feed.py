"""Analytics of the second, loosely typed transaction feed (the loaded sample)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwork.operators.graph import linked_components
from ledgerwork.plans import loads as L
from ledgerwork.plans.sqltext import with_loaded


def feed_account_summary(sample: DataFrame) -> DataFrame:
    t = F.lower(F.col("transaction_type"))
    gap_seconds = F.timestamp_diff("SECOND", F.col("previous_transaction_date"),
                                   F.col("transaction_date"))
    return (sample.where(F.col("account_id").isNotNull()).groupBy("account_id")
            .agg(F.count(F.lit(1)).alias("transactions"),
                 F.coalesce(F.sum(F.when(t == "debit", F.col("transaction_amount"))), F.lit(0))
                  .cast("decimal(38,2)").alias("total_debit"),
                 F.coalesce(F.sum(F.when(t == "credit", F.col("transaction_amount"))), F.lit(0))
                  .cast("decimal(38,2)").alias("total_credit"),
                 F.max("transaction_date").alias("last_transaction_date"),
                 (F.avg(gap_seconds) / 86400.0).alias("avg_days_since_previous")))


def feed_device_sharing(sample: DataFrame) -> DataFrame:
    g = (sample.where(F.col("device_id").isNotNull()).groupBy("device_id")
         .agg(F.count_distinct("account_id").alias("accounts"),
              F.count(F.lit(1)).alias("transactions"),
              F.min("transaction_date").alias("first_seen"),
              F.max("transaction_date").alias("last_seen")))
    return g.where(F.col("accounts") >= 2)


def feed_login_risk(sample: DataFrame) -> DataFrame:
    multi = F.col("login_attempts") > 1
    g = (sample.where(F.col("account_id").isNotNull()).groupBy("account_id")
         .agg(F.count(F.lit(1)).alias("transactions"),
              F.count_if(multi).alias("multi_login_transactions"),
              F.max("login_attempts").alias("max_login_attempts"),
              F.sum(F.when(multi, F.col("transaction_amount"))).cast("decimal(38,2)")
               .alias("multi_login_amount")))
    return g.where(F.col("multi_login_transactions") > 0)


def device_linked_account_clusters(sample: DataFrame) -> DataFrame:
    """Accounts joined, directly or through other accounts, by shared devices."""
    links = (sample.where(F.col("account_id").isNotNull() & F.col("device_id").isNotNull())
             .select("account_id", "device_id").distinct())
    comp = linked_components(links, "account_id", "device_id")
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    devices = (links.join(comp, "account_id").groupBy("component")
               .agg(F.count_distinct("device_id").alias("cluster_devices")))
    return (comp.join(sizes, "component").join(devices, "component")
            .select("account_id", F.col("component").alias("cluster_id"), "cluster_size",
                    "cluster_devices"))


def feed_anomaly_scores(sample: DataFrame) -> DataFrame:
    """How unusual each feed transaction is for its account, device and logins.

    Three signals, each from a per-key aggregate joined back: the amount's
    z-score within its account, the session duration's z-score within its
    account, and how many accounts share the device. Together with the
    login attempts they give a score in [0, 1): 1 - exp(-d / 4) where d sums
    the squared positive z-scores, the extra login attempts and the extra
    accounts on the device.
    """
    amt = F.col("transaction_amount").cast("double")
    dur = F.col("transaction_duration").cast("double")
    acct = (sample.where(F.col("account_id").isNotNull()).groupBy("account_id")
            .agg(F.avg(amt).alias("amt_mean"), F.stddev_pop(amt).alias("amt_sd"),
                 F.avg(dur).alias("dur_mean"), F.stddev_pop(dur).alias("dur_sd")))
    dev = (sample.where(F.col("device_id").isNotNull()).groupBy("device_id")
           .agg(F.count_distinct("account_id").alias("device_accounts")))
    j = sample.join(acct, "account_id", "left").join(dev, "device_id", "left")

    def z(x: F.Column, m: str, sd: str) -> F.Column:
        return F.when(F.col(sd) > 0, (x - F.col(m)) / F.col(sd)).otherwise(F.lit(0.0))

    amount_z = F.coalesce(z(amt, "amt_mean", "amt_sd"), F.lit(0.0))
    duration_z = F.coalesce(z(dur, "dur_mean", "dur_sd"), F.lit(0.0))
    logins = F.coalesce(F.col("login_attempts").cast("double"), F.lit(1.0))
    shared = F.coalesce(F.col("device_accounts").cast("double"), F.lit(1.0))
    d = (F.pow(F.greatest(amount_z, F.lit(0.0)), 2) + F.pow(F.greatest(duration_z, F.lit(0.0)), 2)
         + F.greatest(logins - 1, F.lit(0.0)) + F.greatest(shared - 1, F.lit(0.0)))
    return j.select("transaction_id", "account_id", "device_id",
                    amount_z.alias("amount_z"), duration_z.alias("duration_z"),
                    F.col("login_attempts"), F.coalesce("device_accounts", F.lit(0))
                    .cast("bigint").alias("device_accounts"),
                    (1 - F.exp(-d / 4)).alias("anomaly_score"))


# ---------------------------------------------------------------------------
# Reference statements in DuckDB SQL over the raw extracts.

_S = {"trx_sample": L.TRX_SAMPLE_SQL}

FEED_ACCOUNT_SUMMARY_SQL = with_loaded("""
SELECT account_id, count(*) AS transactions,
       CAST(coalesce(sum(transaction_amount) FILTER (WHERE lower(transaction_type) = 'debit'), 0)
            AS DECIMAL(38,2)) AS total_debit,
       CAST(coalesce(sum(transaction_amount) FILTER (WHERE lower(transaction_type) = 'credit'), 0)
            AS DECIMAL(38,2)) AS total_credit,
       max(transaction_date) AS last_transaction_date,
       avg(epoch(transaction_date) - epoch(previous_transaction_date)) / 86400.0 AS avg_days_since_previous
FROM trx_sample WHERE account_id IS NOT NULL GROUP BY 1
""", **_S)

FEED_DEVICE_SHARING_SQL = with_loaded("""
SELECT device_id, count(DISTINCT account_id) AS accounts, count(*) AS transactions,
       min(transaction_date) AS first_seen, max(transaction_date) AS last_seen
FROM trx_sample WHERE device_id IS NOT NULL GROUP BY 1 HAVING count(DISTINCT account_id) >= 2
""", **_S)

FEED_LOGIN_RISK_SQL = with_loaded("""
SELECT account_id, count(*) AS transactions, count(*) FILTER (WHERE login_attempts > 1) AS multi_login_transactions,
       max(login_attempts) AS max_login_attempts,
       CAST(sum(transaction_amount) FILTER (WHERE login_attempts > 1) AS DECIMAL(38,2)) AS multi_login_amount
FROM trx_sample WHERE account_id IS NOT NULL GROUP BY 1 HAVING count(*) FILTER (WHERE login_attempts > 1) > 0
""", **_S)

DEVICE_LINKED_ACCOUNT_CLUSTERS_SQL = with_loaded("""
, e AS (SELECT DISTINCT account_id, device_id FROM trx_sample
        WHERE account_id IS NOT NULL AND device_id IS NOT NULL),
aa AS (SELECT DISTINCT e1.account_id AS a, e2.account_id AS b FROM e e1 JOIN e e2 USING (device_id)),
r AS (SELECT * FROM (WITH RECURSIVE reach(a, b) AS (
        SELECT a, b FROM aa UNION SELECT reach.a, aa.b FROM reach JOIN aa ON reach.b = aa.a)
      SELECT * FROM reach))
SELECT r.a AS account_id, min(r.b) AS cluster_id, count(DISTINCT r.b) AS cluster_size,
       count(DISTINCT e.device_id) AS cluster_devices
FROM r JOIN e ON e.account_id = r.b GROUP BY r.a
""", **_S)
