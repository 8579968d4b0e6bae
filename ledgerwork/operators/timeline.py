"""Per-account timeline operators that stay balanced however hot one account is.

A window partitioned by account alone sends all of an account's rows to one
task, and one account (or one account-day) may carry a large share of all
transactions. These operators range-partition the rows by (account, time,
tie-break) instead: Spark picks the partition bounds from a sample, so a hot
account is split across many partitions by time. The partitioning is
checkpointed, which pins each row's partition, and whatever a partition
needs from earlier ones (a running total, the previous time, the open
session) comes from a small table with one row per partition and account.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwork.settings import checkpointed

_EPOCH = _dt.datetime(1970, 1, 1)


def micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 of a zone-less timestamp (no time-zone shifts)."""
    return F.timestamp_diff("MICROSECOND", F.lit(_EPOCH).cast("timestamp_ntz"), ts)


def event_time(ts: Column) -> Column:
    """A zone-less timestamp as the instant of the same wall-clock time in UTC.

    Watermarks and event-time windows need an instant; reading the wall
    clock as UTC keeps hour boundaries on the wall clock whatever the
    session's time zone.
    """
    return F.timestamp_micros(micros(ts))


def wall_clock(instant: Column) -> Column:
    """The inverse of ``event_time``: an instant back to its UTC wall-clock time."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant),
                           F.lit(_EPOCH).cast("timestamp_ntz"))


def range_buckets(df: DataFrame, key: str, order: list[str],
                  partitions: int | None = None) -> DataFrame:
    """Add ``_b``: the range partition of each row by (key, *order), pinned by a checkpoint.

    Buckets are ordered: within a key, a lower bucket holds earlier rows.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (df.repartitionByRange(n, key, *order)
              .withColumn("_b", F.spark_partition_id())
              .transform(checkpointed))


def _earlier(key: str) -> Window:
    return Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)


def running_sum(df: DataFrame, key: str, order: list[str], value: str, out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the key's rows up to and including this one.

    ``order`` must make rows of a key unique (end it with an id).
    """
    d = range_buckets(df, key, order)
    totals = d.groupBy(key, "_b").agg(F.sum(value).alias("_bt"))
    offsets = totals.select(key, "_b", F.coalesce(F.sum("_bt").over(_earlier(key)), F.lit(0))
                            .alias("_off"))
    upto = (Window.partitionBy(key, "_b").orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (d.withColumn("_in", F.sum(value).over(upto))
             .join(offsets, [key, "_b"])
             .select(*df.columns, (F.col("_off") + F.col("_in")).alias(out)))


def preceding_values(df: DataFrame, key: str, order: list[str], value: str, n: int, out: str) -> DataFrame:
    """Add ``out``: the values of the key's ``n`` rows before this one, the earliest first (fewer if there are fewer).

    ``order`` must make rows of a key unique, and ``value`` must not be NULL.
    """
    d = range_buckets(df.where(F.col(key).isNotNull()), key, order)
    # Only the first and the last key of a bucket can have rows in others. That is two small rows a bucket.
    edges = (d.groupBy("_b").agg(F.array_distinct(F.array(F.min(key), F.max(key))).alias("_keys"))
             .select("_b", F.explode("_keys").alias(key)))
    latest = Window.partitionBy(key, "_b").orderBy(*[F.desc(c) for c in order])
    ends = (d.join(F.broadcast(edges), [key, "_b"]).withColumn("_place", F.row_number().over(latest))
            .where(F.col("_place") <= n).groupBy(key, "_b")
            .agg(F.sort_array(F.collect_list(F.struct(*order, F.col(value).alias("_value")))).alias("_end")))
    # Each bucket holds a row of the key at least, so the n buckets before hold the n rows before.
    before = Window.partitionBy(key).orderBy("_b").rowsBetween(-n, -1)
    carried = ends.select(key, "_b", F.flatten(F.collect_list("_end._value").over(before)).alias("_carried"))
    inside = F.collect_list(value).over(Window.partitionBy(key, "_b").orderBy(*order).rowsBetween(-n, -1))
    return (d.withColumn("_inside", inside).join(carried, [key, "_b"], "left")
             .withColumn("_run", F.concat(F.coalesce("_carried", F.array()), "_inside"))
             .select(*df.columns, F.slice("_run", F.greatest(F.size("_run") - n, F.lit(0)) + 1, F.lit(n)).alias(out)))


def trailing_count(df: DataFrame, key: str, ts: str, tiebreak: str, window_us: int,
                   out: str) -> DataFrame:
    """Add ``out``: rows of the same key with time in [t - window, t], ties included.

    Each row enters the count at t and leaves it just after t + window. A
    running sum in (key, time, kind) order, read once all rows of time t have
    entered, is the count, so no row's frame has to fit in one task and the
    rows pass through with the sum. ``tiebreak`` must make rows of a key
    unique; rows without one are counted but not returned.
    """
    t = micros(F.col(ts))
    enters, reads, leaves = 0, 1, 2
    steps = F.explode(F.array(*[
        F.struct(at.alias("_t"), F.lit(kind).alias("_kind"), F.lit(weight).alias("_w"))
        for at, kind, weight in ((t, enters, 1), (t, reads, 0), (t + window_us, leaves, -1))])).alias("_step")
    events = df.select("*", steps).select(*df.columns, "_step.*")
    counted = running_sum(events, key, ["_t", "_kind", tiebreak], "_w", out)
    return (counted.where((F.col("_kind") == reads) & F.col(tiebreak).isNotNull())
            .select(*df.columns, F.col(out).cast("bigint")))


def sessions(df: DataFrame, key: str, ts: str, tiebreak: str, gap_us: int) -> DataFrame:
    """Add ``session_start`` to each row: sessions split where the key is idle over the gap.

    A row starts a session when the time since the key's previous row
    exceeds ``gap_us``; a gap equal to it continues the session. Start times
    strictly increase within a key, so the session's start identifies it.
    The previous row of a bucket's first row, and the session open when a
    bucket starts, come from per-bucket aggregates of earlier buckets.
    """
    d = range_buckets(df.withColumn("_t", micros(F.col(ts))), key, ["_t", tiebreak])
    in_bucket = Window.partitionBy(key, "_b").orderBy("_t", tiebreak)
    d = d.withColumn("_prev_in", F.lag("_t").over(in_bucket))
    last = d.groupBy(key, "_b").agg(F.max("_t").alias("_last"))
    last = last.select(key, "_b", F.max("_last").over(_earlier(key)).alias("_prev_b"))
    d = d.join(last, [key, "_b"])
    prev = F.coalesce(F.col("_prev_in"), F.col("_prev_b"))
    d = d.withColumn("_start", F.when(prev.isNull() | ((F.col("_t") - prev) > gap_us), F.col(ts)))
    upto = in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    d = d.withColumn("_open", F.max("_start").over(upto))
    opened = d.groupBy(key, "_b").agg(F.max("_start").alias("_bs"))
    opened = opened.select(key, "_b", F.max("_bs").over(_earlier(key)).alias("_carry"))
    return (d.join(opened, [key, "_b"])
             .select(*df.columns, F.coalesce(F.col("_open"), F.col("_carry")).alias("session_start")))
