"""Streaming aggregates, alerts and joins over the ingested sink tables.

Downstream streams read the ingest sinks as streams of new files, so they
see each transaction once however often it was re-sent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerwork.functions.columns import strict_timestamp
from ledgerwork.operators.timeline import event_time, wall_clock
from ledgerwork.sources import specs
from ledgerwork.sources.tablestore import TableStore
from ledgerwork.streaming.ingest import append_new
from ledgerwork.streaming.sources import stream_extract, stream_table


def daily_channel_totals(spark: SparkSession, fact_sink: str, store_root: str,
                         checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Running count and value per business date and channel; no row is too late.

    The aggregation state (one row per date and channel) lives in the
    checkpoint, so a restart resumes the totals. After each batch the full
    totals are published as a new version of the ``daily_channel_totals`` table.
    """
    facts = stream_table(spark, fact_sink)
    totals = facts.groupBy("transaction_date", "channel_id").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("amount").cast("decimal(38,2)").alias("total_amount"),
        F.count_if(F.col("status") == "SUCCESS").alias("success_transactions"))
    store = TableStore(spark, store_root)

    def publish(batch: DataFrame, batch_id: int) -> None:
        store.publish("daily_channel_totals", batch)

    w = (totals.writeStream.outputMode("complete").foreachBatch(publish)
         .option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def failed_bursts(spark: SparkSession, fact_sink: str, accounts: DataFrame, customers: DataFrame,
                  store_root: str, checkpoint: str, n: int = 5,
                  available_now: bool = True) -> StreamingQuery:
    """Customer-days with at least n failed transactions, raised as soon as they reach n.

    Failed facts join the static owner table (account -> customer); counts
    per customer-day are kept in streaming state, and each batch's changed
    counts at or over the threshold are merged into the ``failed_bursts`` table.
    """
    owners = (accounts.select("account_id", "customer_id")
              .join(customers.select("customer_id", "full_name"), "customer_id"))
    failed = (stream_table(spark, fact_sink).where(F.upper(F.col("status")) == "FAILED")
              .select("account_id", "transaction_date"))
    counts = (failed.join(owners, "account_id")
              .groupBy("transaction_date", "customer_id", "full_name")
              .agg(F.count(F.lit(1)).alias("total_failed_attempts")))
    store = TableStore(spark, store_root)
    keys = ["transaction_date", "customer_id"]

    def merge(batch: DataFrame, batch_id: int) -> None:
        reached = batch.where(F.col("total_failed_attempts") >= n)
        if store.current_version("failed_bursts") is None:
            store.publish("failed_bursts", reached)
            return
        old = store.read("failed_bursts")
        kept = old.join(reached.select(*keys), keys, "left_anti")
        store.publish("failed_bursts", kept.unionByName(reached))

    w = (counts.writeStream.outputMode("update").foreachBatch(merge)
         .option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def hourly_counts(spark: SparkSession, fact_sink: str, sink: str, checkpoint: str,
                  lateness: str = "2 hours", available_now: bool = True) -> StreamingQuery:
    """Hourly counts per channel, each hour closed once the watermark passes it.

    Rows later than the lateness allowance behind the newest posting time
    are dropped; a closed hour is written once and never changes.
    """
    facts = (stream_table(spark, fact_sink).where(F.col("transaction_at").isNotNull())
             .withColumn("_ev", event_time(F.col("transaction_at"))))
    counts = (facts.withWatermark("_ev", lateness)
              .groupBy(F.window("_ev", "1 hour").alias("w"), "channel_id")
              .agg(F.count(F.lit(1)).alias("transactions"),
                   F.sum("amount").cast("decimal(38,2)").alias("total_amount"))
              .select(wall_clock(F.col("w.start")).alias("hour_start"),
                      wall_clock(F.col("w.end")).alias("hour_end"),
                      "channel_id", "transactions", "total_amount"))
    w = (counts.writeStream.outputMode("append").format("parquet")
         .option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start(sink)


def fraud_label_join(spark: SparkSession, fact_sink: str, label_sink: str, sink: str,
                     checkpoint: str, within_hours: int = 72,
                     available_now: bool = True) -> StreamingQuery:
    """Match labels to the transaction they flag, within ``within_hours`` after it.

    Whichever side arrives last completes a pair, however late: the ids of
    each batch's new facts and labels are looked up in both sinks. Pairs
    already written are skipped, so a replayed batch repeats none.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        ids = batch.distinct()
        facts = (spark.read.parquet(fact_sink).join(ids, "transaction_id", "left_semi")
                 .select("transaction_id", "transaction_at", "amount", "channel_id"))
        labels = spark.read.parquet(label_sink).select("transaction_id", "is_fraud", "fraud_score", "flagged_at")
        delay = F.timestamp_diff("SECOND", F.col("transaction_at"), F.col("flagged_at"))
        pairs = (facts.join(labels, "transaction_id")
                 .where((F.col("flagged_at") >= F.col("transaction_at"))
                        & (F.col("flagged_at") <= F.col("transaction_at") + F.expr(f"INTERVAL {within_hours} HOURS")))
                 .select("transaction_id", "transaction_at", "amount", "channel_id", "is_fraud", "fraud_score",
                         "flagged_at", F.floor(delay / 60).cast("bigint").alias("minutes_to_flag")))
        append_new(spark, pairs, sink, "transaction_id")

    arrived = (stream_table(spark, fact_sink).select("transaction_id")
               .unionByName(stream_table(spark, label_sink).select("transaction_id")))
    w = arrived.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def unbooked_messages(spark: SparkSession, source: str, store_root: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Live messages whose transaction is not booked, reported as both extracts arrive in any order.

    Streaming state has a row per transaction id: its messages and whether it
    is booked. A booking may come at any time, so no id is ever forgotten. Each
    batch puts the changed ids into the ``unbooked_messages`` table, or
    takes them out once booked. A repeated batch brings the same totals and changes nothing.
    """
    messages = (stream_extract(spark, source, specs.TRX_MESSAGES)
                .select("transaction_id", strict_timestamp(F.col("received_at")).alias("received_at"), F.lit(False).alias("booking")))
    bookings = (stream_extract(spark, source, specs.TRANSACTIONS)
                .select("transaction_id", F.lit(None).cast("timestamp_ntz").alias("received_at"), F.lit(True).alias("booking")))
    ids = (messages.unionByName(bookings).where(F.col("transaction_id").isNotNull()).groupBy("transaction_id")
           .agg(F.count_if(~F.col("booking")).alias("messages"), F.min("received_at").alias("first_received_at"),
                F.max("received_at").alias("last_received_at"), F.max("booking").alias("booked")))
    store = TableStore(spark, store_root)

    def merge(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(~F.col("booked")).drop("booked")
        if store.current_version("unbooked_messages") is not None:
            kept = store.read("unbooked_messages").join(batch.select("transaction_id"), "transaction_id", "left_anti")
            rows = kept.unionByName(rows)
        store.publish("unbooked_messages", rows)

    w = ids.writeStream.outputMode("update").foreachBatch(merge).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


STREAMING_UNBOOKED_MESSAGES_SQL = """
SELECT transaction_id, count(*) AS messages, min(strptime(received_at, '%Y-%m-%d %H:%M:%S')) AS first_received_at,
       max(strptime(received_at, '%Y-%m-%d %H:%M:%S')) AS last_received_at
FROM trx_messages
WHERE transaction_id IS NOT NULL
  AND transaction_id NOT IN (SELECT transaction_id FROM bank_transactions WHERE transaction_id IS NOT NULL)
GROUP BY 1
"""


# ---------------------------------------------------------------------------
# Reference statements in DuckDB SQL over the raw extracts: the final state of
# each stream after the whole extract has arrived.

def _sql():
    from ledgerwork.plans import loads as L
    from ledgerwork.plans.sqltext import with_loaded
    fact = {"fact": L.FACT_TRANSACTIONS_SQL}
    totals = with_loaded("""
SELECT transaction_date, channel_id, count(*) AS transactions,
       CAST(sum(amount) AS DECIMAL(38,2)) AS total_amount, count(*) FILTER (WHERE status = 'SUCCESS') AS success_transactions
FROM fact GROUP BY 1, 2
""", **fact)
    join = with_loaded("""
SELECT f.transaction_id, f.transaction_at, f.amount, f.channel_id, l.is_fraud, l.fraud_score, l.flagged_at,
       CAST(floor((epoch(l.flagged_at) - epoch(f.transaction_at)) / 60) AS BIGINT) AS minutes_to_flag
FROM fact f JOIN dim_fraud_labels l ON l.transaction_id = f.transaction_id
WHERE l.flagged_at >= f.transaction_at AND l.flagged_at <= f.transaction_at + INTERVAL 72 HOUR
""", fact=L.FACT_TRANSACTIONS_SQL, dim_fraud_labels=L.DIM_FRAUD_LABELS_SQL)
    sample = f"SELECT * EXCLUDE (etl_loaded_at) FROM ({L.TRX_SAMPLE_SQL})"
    return totals, join, sample


STREAMING_DAILY_CHANNEL_TOTALS_SQL, STREAMING_FRAUD_LABEL_JOIN_SQL, \
    STREAMING_TRX_SAMPLE_INGEST_SQL = _sql()
