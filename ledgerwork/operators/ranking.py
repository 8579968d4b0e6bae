"""Exact ranks over a whole table without a single-partition window.

A window with no PARTITION BY sends every row to one task. These operators
instead aggregate the ranked column to its distinct values (ties collapse
map-side), range-partition the distinct values, and turn per-partition
totals into offsets. Only one row per range partition ever meets in a
single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwork.settings import checkpointed


def count_below(df: DataFrame, value: str, out: str, descending: bool = False,
                weight: str | None = None) -> DataFrame:
    """Add ``out``: the number of rows whose ``value`` is strictly lower.

    With ``descending`` it counts rows whose value is strictly higher; with
    ``weight`` it sums that column over those rows instead of counting. Rows
    with a NULL value get NULL and are not counted. The distinct values are
    checkpointed once partitioned, so both uses of the partition ids read
    the same partitioning, also after an executor is lost.
    """
    hist = (df.where(F.col(value).isNotNull())
              .groupBy(F.col(value).alias("_v"))
              .agg((F.sum(weight) if weight else F.count(F.lit(1))).alias("_c"))
              .withColumn("_k", -F.col("_v") if descending else F.col("_v")))
    parts = (hist.repartitionByRange("_k")
                 .withColumn("_pid", F.spark_partition_id())
                 .transform(checkpointed))
    totals = parts.groupBy("_pid").agg(F.sum("_c").alias("_t"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    # One row per range partition: a proven bound on the broadcast side.
    offsets = totals.select("_pid", F.coalesce(F.sum("_t").over(before), F.lit(0)).alias("_off"))
    inside = Window.partitionBy("_pid").orderBy("_k").rowsBetween(Window.unboundedPreceding, -1)
    ranked = (parts.withColumn("_in", F.coalesce(F.sum("_c").over(inside), F.lit(0)))
                   .join(F.broadcast(offsets), "_pid")
                   .select(F.col("_v").alias(value), (F.col("_off") + F.col("_in")).alias(out)))
    return df.join(ranked, value, "left")
