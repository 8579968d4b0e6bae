"""Streaming ingest of extracts into append-only sink tables.

Each micro-batch is cleaned by the batch load's rules, reduced to one row
per key inside the batch, and stripped of keys the sink already holds before
it is appended. Spark replays a micro-batch whose commit did not complete;
the anti join against the sink makes that replay write nothing twice, so
the sink gets every key exactly once across batches and restarts.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerwork.operators.dedup import dedup_by_key, keep_first
from ledgerwork.plans import loads as L
from ledgerwork.settings import DEFAULT_LOAD_TIME
from ledgerwork.sources import specs
from ledgerwork.sources.extracts import stage
from ledgerwork.streaming.sources import _is_dir, stream_extract


def _new_keys(spark: SparkSession, batch: DataFrame, sink: str, key: str) -> DataFrame:
    """Rows of ``batch`` whose key the sink does not hold yet.

    Only sink rows inside the batch's key range are read: sink files are
    written sorted by key, so Parquet statistics skip the row groups of
    other ranges and the check does not grow with the whole sink.
    """
    if not _is_dir(spark, sink):
        return batch
    lo, hi = batch.agg(F.min(key), F.max(key)).first()
    if lo is None:
        return batch
    written = (spark.read.parquet(sink).select(key)
               .where(F.col(key).between(F.lit(lo), F.lit(hi))))
    return batch.join(written, key, "left_anti")


def _append(df: DataFrame, sink: str, key: str) -> None:
    df.sortWithinPartitions(key).write.mode("append").parquet(sink)


def append_new(spark: SparkSession, rows: DataFrame, sink: str, key: str) -> None:
    """Append the rows whose key the sink does not hold yet."""
    _append(_new_keys(spark, rows, sink, key), sink, key)


def ingest_facts(spark: SparkSession, source: str, sink: str, checkpoint: str,
                 at: _dt.datetime | None = DEFAULT_LOAD_TIME,
                 available_now: bool = True) -> StreamingQuery:
    """Stream the transaction extract into the fact sink, each id written once.

    A row whose date or time does not parse fails its batch before anything
    of the batch is written, which stops the stream.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        staged = dedup_by_key(stage(batch, specs.TRANSACTIONS), "transaction_id")
        fresh = _new_keys(spark, staged, sink, "transaction_id")
        _append(L.fact_from_staged(fresh, at), sink, "transaction_id")

    return _start(stream_extract(spark, source, specs.TRANSACTIONS), write_batch, checkpoint,
                  available_now)


def ingest_fraud_labels(spark: SparkSession, source: str, sink: str, checkpoint: str,
                        at: _dt.datetime | None = DEFAULT_LOAD_TIME,
                        available_now: bool = True) -> StreamingQuery:
    """Stream the fraud label extract into a label sink, each id written once."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        labels = L.dim_fraud_labels(batch, at)
        _append(_new_keys(spark, labels, sink, "transaction_id"), sink, "transaction_id")

    return _start(stream_extract(spark, source, specs.FRAUD_LABELS), write_batch, checkpoint,
                  available_now)


def ingest_trx_feed(spark: SparkSession, source: str, sink: str, checkpoint: str,
                    available_now: bool = True) -> StreamingQuery:
    """Stream the second feed in delivery order; the first row of each id wins."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        s = stage(batch, specs.TRX_FEED)
        first = keep_first(s, "transaction_id", "line_no").where(F.col("transaction_id").isNotNull())
        fresh = _new_keys(spark, first, sink, "transaction_id")
        _append(L.parse_trx_feed(fresh).drop("line_no"), sink, "transaction_id")

    return _start(stream_extract(spark, source, specs.TRX_FEED), write_batch, checkpoint,
                  available_now)


def _start(stream: DataFrame, fn, checkpoint: str, available_now: bool) -> StreamingQuery:
    w = stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()
