"""Tables for fraud investigators: what could be secured, who took over a device, and how risk spreads."""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwork.operators.intervals import following_pairs, latest_before
from ledgerwork.operators.timeline import micros, preceding_values
from ledgerwork.plans import loads as L
from ledgerwork.plans.sqltext import with_loaded
from ledgerwork.settings import checkpointed

DAY = 24 * 3600


def fraud_flag_balances(labels: DataFrame, fact: DataFrame) -> DataFrame:
    """The balance known on the account when each fraud label was raised.

    That is the balance after the account's latest successful transaction up to
    ``flagged_at``; of equal times the largest transaction id counts. Labels
    without a transaction, an account, a time or an earlier balance stay, with NULLs.
    """
    flagged = (labels.select("transaction_id", "flagged_at")
               .join(fact.select("transaction_id", "account_id", "amount"), "transaction_id", "left")
               .withColumn("time", F.col("flagged_at")).transform(checkpointed))
    accounts = flagged.select("account_id").distinct()
    balances = (fact.where((F.col("status") == "SUCCESS") & F.col("balance_after").isNotNull() & F.col("transaction_at").isNotNull())
                .join(accounts, "account_id", "left_semi")
                .select("account_id", F.col("transaction_at").alias("time"), "transaction_id", "balance_after"))
    open_ = F.col("account_id").isNull() | F.col("flagged_at").isNull()
    found = latest_before(flagged.where(~open_), balances, "account_id", "time", "transaction_id", "balance_after")
    return (found.unionByName(flagged.where(open_), allowMissingColumns=True)
            .select("transaction_id", "flagged_at", "account_id", "amount", F.col("found.order").alias("balance_transaction_id"),
                    F.col("found.value").alias("balance_at_flag")))


def device_handovers(sample: DataFrame, gap_seconds: int = DAY) -> DataFrame:
    """Pairs of transactions by different accounts on one device, the later within ``gap_seconds`` of the earlier's end.

    A transaction lasts for its duration, or no time if that is NULL or
    negative. Rows without account, device or time take no part.
    """
    begin = F.floor(micros(F.col("transaction_date")) / 1_000_000)
    rows = (sample.where(F.col("account_id").isNotNull() & F.col("device_id").isNotNull() & F.col("transaction_date").isNotNull())
            .select("transaction_id", "device_id", "account_id", begin.alias("begin"),
                    (begin + F.greatest(F.coalesce("transaction_duration", F.lit(0)), F.lit(0))).alias("end")))
    pairs = following_pairs(rows, "device_id", "account_id", "begin", "end", "transaction_id", gap_seconds)
    return pairs.select(
        F.col("earlier.transaction_id").alias("earlier_transaction_id"), F.col("later.transaction_id").alias("later_transaction_id"),
        F.col("earlier.device_id").alias("device_id"), F.col("earlier.account_id").alias("earlier_account_id"),
        F.col("later.account_id").alias("later_account_id"),
        F.greatest(F.col("later.begin") - F.col("earlier.end"), F.lit(0)).cast("bigint").alias("gap_seconds"))


# Share of risk that moves on to linked accounts, and steps of the solution. Each
# step shrinks the error to 0.44 of it at most, which leaves less than 1e-11.
PASSED_ON = 0.85
STEPS = 32


def feed_risk_spread(sample: DataFrame) -> DataFrame:
    """Risk of accounts that share devices or addresses with accounts of repeated logins, directly or through others.

    Risk starts with the accounts that needed more than one login, by how often. An account keeps 15% of
    its start and passes 85% of its risk on over its links: to one of its devices or addresses, then to one of the
    accounts that used it. The balance of both is solved by Chebyshev steps, which
    need far fewer rounds than passing risk on until it settles. A step shuffles distinct
    links with their counts, so a device that a third of all rows share adds one row per account.
    """
    rows = sample.where(F.col("account_id").isNotNull())
    starts = (rows.groupBy("account_id").agg(F.count_if(F.col("login_attempts") > 1).alias("repeated")).transform(checkpointed))
    accounts, repeated = starts.agg(F.count("*"), F.coalesce(F.sum("repeated"), F.lit(0))).first()
    start = (F.col("repeated") / F.lit(float(repeated))) if repeated else F.lit(1.0) / F.lit(float(max(1, accounts)))
    links = (rows.select("account_id", F.explode(F.array(
        F.struct(F.lit("device").alias("kind"), F.col("device_id").alias("name")),
        F.struct(F.lit("address").alias("kind"), F.col("ip_address").alias("name")))).alias("via"))
        .where(F.col("via.name").isNotNull()).groupBy("account_id", "via").agg(F.count("*").cast("double").alias("links")))
    of_account = links.groupBy("account_id").agg(F.sum("links").alias("of_account"))
    of_via = links.groupBy("via").agg(F.sum("links").alias("of_via"))
    steps = (links.join(of_account, "account_id").join(of_via, "via")
             .select("account_id", "via", (F.col("links") / F.col("of_account")).alias("out"),
                     (F.col("links") / F.col("of_via")).alias("back")).transform(checkpointed))
    state = (starts.select("account_id", start.alias("start_risk"))
             .withColumn("risk", F.col("start_risk")).withColumn("move", F.lit(0.0)).transform(checkpointed))
    # The system's eigenvalues lie between 1 - PASSED_ON and 1.
    middle, half = 1 - PASSED_ON / 2, PASSED_ON / 2
    size = keep = 0.0
    for k in range(STEPS):
        keep = (half * size / 2) ** 2 * (2 if k == 1 else 1)
        size = 1 / (middle - keep / size) if k else 1 / middle
        held = (steps.join(state.select("account_id", "risk"), "account_id").groupBy("via")
                .agg(F.sum(F.col("risk") * F.col("out")).alias("held")))
        passed = steps.join(held, "via").groupBy("account_id").agg(F.sum(F.col("held") * F.col("back")).alias("passed"))
        # An account without links passes all risk to itself.
        rest = ((1 - PASSED_ON) * F.col("start_risk") + PASSED_ON * F.coalesce("passed", "risk") - F.col("risk"))
        state = (state.join(passed, "account_id", "left").withColumn("move", rest + keep * F.col("move"))
                 .select("account_id", "start_risk", (F.col("risk") + size * F.col("move")).alias("risk"), "move"))
        if k % 4 == 3:
            state = state.transform(checkpointed)
    return state.select("account_id", "start_risk", "risk")


# Transactions looked at before each one, steps in a pattern, and the percentage of fraud that a pattern must precede.
RUN = 5
PATTERN = 3
OFTEN_PERCENT = 5


def activity_before_fraud(fact: DataFrame, labels: DataFrame) -> DataFrame:
    """Sequences of transaction types and channels that often come before confirmed fraud, and how often before others.

    A pattern is one to three steps that occur in this order, with gaps, among the
    account's five transactions before. Patterns are counted before the shuffle, so it
    carries one row per task and pattern. Transactions without an account, time, type or channel are left out.
    """
    fraud = labels.where("is_fraud").select("transaction_id", F.lit(1).alias("fraud"))
    steps = (fact.dropna(subset=["account_id", "transaction_at", "transaction_type", "channel_id"])
             .select("account_id", "transaction_at", "transaction_id",
                     F.concat("transaction_type", F.lit("@"), F.col("channel_id").cast("string")).alias("step"))
             .join(fraud, "transaction_id", "left"))
    runs = preceding_values(steps, "account_id", ["transaction_at", "transaction_id"], "step", RUN, "run")
    # Missing places of short runs make their patterns NULL. The empty pattern is in every run and so counts them all.
    places = [F.get("run", F.lit(k)) for k in range(RUN)]
    patterns = [F.lit("")] + [reduce(lambda a, b: F.concat(a, F.lit(" > "), b), picked)
                              for n in range(1, PATTERN + 1) for picked in combinations(places, n)]
    counts = (runs.select(F.coalesce("fraud", F.lit(0)).alias("fraud"),
                          F.explode(F.array_compact(F.array_distinct(F.array(*patterns)))).alias("pattern"))
              .groupBy("pattern").agg(F.sum("fraud").alias("fraud_runs"), F.sum(1 - F.col("fraud")).alias("other_runs"))
              .transform(checkpointed))
    total = counts.where("pattern = ''").first()
    frauds, others = (total.fraud_runs, total.other_runs) if total else (0, 0)
    return (counts.where((F.col("pattern") != "") & (F.col("fraud_runs") > 0) & (F.col("fraud_runs") * 100 >= OFTEN_PERCENT * frauds))
            .select("pattern", "fraud_runs", "other_runs",
                    F.try_divide(F.col("fraud_runs").cast("double"), F.lit(float(frauds))).alias("fraud_share"),
                    F.try_divide(F.col("other_runs").cast("double"), F.lit(float(others))).alias("other_share")))


# ---------------------------------------------------------------------------
# Reference statements in DuckDB SQL over the raw extracts.

FRAUD_FLAG_BALANCES_SQL = with_loaded("""
SELECT l.transaction_id, l.flagged_at, f.account_id, f.amount,
       b.transaction_id AS balance_transaction_id, b.balance_after AS balance_at_flag
FROM labels l LEFT JOIN fact f ON f.transaction_id = l.transaction_id
LEFT JOIN fact b ON b.account_id = f.account_id AND b.status = 'SUCCESS' AND b.balance_after IS NOT NULL
                AND b.transaction_at <= l.flagged_at
QUALIFY row_number() OVER (PARTITION BY l.transaction_id
                           ORDER BY b.transaction_at DESC NULLS LAST, b.transaction_id DESC NULLS LAST) = 1
""", fact=L.FACT_TRANSACTIONS_SQL, labels=L.DIM_FRAUD_LABELS_SQL)

DEVICE_HANDOVERS_SQL = with_loaded("""
, used AS (SELECT *, transaction_date + greatest(coalesce(transaction_duration, 0), 0) * INTERVAL 1 SECOND AS ended FROM trx_sample)
SELECT a.transaction_id AS earlier_transaction_id, b.transaction_id AS later_transaction_id, a.device_id,
       a.account_id AS earlier_account_id, b.account_id AS later_account_id,
       CAST(greatest(epoch(b.transaction_date) - epoch(a.ended), 0) AS BIGINT) AS gap_seconds
FROM used a JOIN used b ON a.device_id = b.device_id AND a.account_id <> b.account_id
WHERE (a.transaction_date, a.transaction_id) < (b.transaction_date, b.transaction_id)
  AND b.transaction_date <= a.ended + INTERVAL 24 HOUR
""", trx_sample=L.TRX_SAMPLE_SQL)

ACTIVITY_BEFORE_FRAUD_SQL = with_loaded("""
, steps AS (
  SELECT f.account_id, f.transaction_id, f.transaction_type || '@' || f.channel_id AS step, coalesce(l.is_fraud, false) AS fraud,
         row_number() OVER (PARTITION BY f.account_id ORDER BY f.transaction_at, f.transaction_id) AS n
  FROM fact f LEFT JOIN labels l ON l.transaction_id = f.transaction_id
  WHERE f.account_id IS NOT NULL AND f.transaction_at IS NOT NULL AND f.transaction_type IS NOT NULL AND f.channel_id IS NOT NULL),
before AS (
  SELECT t.transaction_id, t.fraud, b.n, b.step
  FROM steps t JOIN steps b ON b.account_id = t.account_id AND b.n BETWEEN t.n - 5 AND t.n - 1),
found AS (
  SELECT transaction_id, fraud, step AS pattern FROM before
  UNION SELECT a.transaction_id, a.fraud, a.step || ' > ' || b.step
  FROM before a JOIN before b ON b.transaction_id = a.transaction_id AND b.n > a.n
  UNION SELECT a.transaction_id, a.fraud, a.step || ' > ' || b.step || ' > ' || c.step
  FROM before a JOIN before b ON b.transaction_id = a.transaction_id AND b.n > a.n
  JOIN before c ON c.transaction_id = a.transaction_id AND c.n > b.n),
totals AS (SELECT count(*) FILTER (WHERE fraud) AS frauds, count(*) FILTER (WHERE NOT fraud) AS others FROM steps)
SELECT pattern, count(*) FILTER (WHERE fraud) AS fraud_runs, count(*) FILTER (WHERE NOT fraud) AS other_runs,
       count(*) FILTER (WHERE fraud) / nullif(any_value(frauds), 0)::DOUBLE AS fraud_share,
       count(*) FILTER (WHERE NOT fraud) / nullif(any_value(others), 0)::DOUBLE AS other_share
FROM found, totals GROUP BY pattern
HAVING count(*) FILTER (WHERE fraud) > 0 AND 20 * count(*) FILTER (WHERE fraud) >= any_value(frauds)
""", fact=L.FACT_TRANSACTIONS_SQL, labels=L.DIM_FRAUD_LABELS_SQL)
