"""Joins by time that stay balanced however hot one key is."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwork.operators.timeline import range_buckets


def latest_before(asked: DataFrame, known: DataFrame, key: str, time: str, order: str, value: str) -> DataFrame:
    """``asked`` with ``found``: of the key's ``known`` rows up to the asked time, the latest (time, order, value).

    Equal times count as known. Both tables hold ``key`` and ``time``; of rows
    with equal times the largest ``order`` is the latest. Rows lie in range
    partitions by (key, time), and the latest row of earlier partitions comes
    from a table with one row per partition and key, so one key's rows never
    have to meet in one task. ``found`` is NULL where nothing was known.
    """
    latest = F.struct(F.col(time).alias("time"), F.col(order).alias("order"), F.col(value).alias("value"))
    facts = known.select(F.col(key).alias("_key"), F.col(time).alias("_time"), F.lit(0).alias("_kind"), latest.alias("_latest"))
    questions = asked.select(F.col(key).alias("_key"), F.col(time).alias("_time"), F.lit(1).alias("_kind"), F.struct("*").alias("_row"))
    # The order spreads a key's rows of one moment too.
    rows = facts.unionByName(questions, allowMissingColumns=True).withColumn("_order", F.col("_latest.order"))
    placed = range_buckets(rows, "_key", ["_time", "_kind", "_order"])
    upto = (Window.partitionBy("_key", "_b").orderBy("_time", "_kind", "_order")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    earlier = Window.partitionBy("_key").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carried = (placed.groupBy("_key", "_b").agg(F.max("_latest").alias("_last"))
               .select(F.col("_key").alias("_of"), F.col("_b").alias("_at"), F.max("_last").over(earlier).alias("_carried")))
    return (placed.withColumn("_inside", F.max("_latest").over(upto)).where("_kind = 1")
            .join(carried, F.col("_key").eqNullSafe(F.col("_of")) & (F.col("_b") == F.col("_at")))
            .select("_row.*", F.coalesce("_inside", "_carried").alias("found")))


def following_pairs(rows: DataFrame, key: str, party: str, start: str, end: str, order: str, gap: int) -> DataFrame:
    """(earlier, later) rows of different parties with one key, where the later starts within ``gap`` of the earlier's end.

    ``start`` and ``end`` are whole numbers; of two rows that with the smaller
    (start, order) is the earlier. Each row stands in the time bin of its start
    and, as an earlier one, in all bins that it can reach, so each pair meets
    once and a hot key is split by time. Bins where only one party occurs are
    dropped before rows are paired.
    """
    width = max(1, gap)

    def side(mark: str, bins: Column) -> DataFrame:
        return rows.select(F.col(key).alias("_key"), bins.alias("_bin"), *(F.col(c).alias(f"{mark}_{c}") for c in rows.columns))

    begins = F.floor(F.col(start) / width)
    earlier = side("a", F.explode(F.sequence(begins, F.floor((F.col(end) + gap) / width))))
    shared = (earlier.groupBy("_key", "_bin").agg(F.min(f"a_{party}").alias("_first"), F.max(f"a_{party}").alias("_last"))
              .where("_first < _last").select("_key", "_bin"))
    pairs = earlier.join(shared, ["_key", "_bin"], "left_semi").join(side("b", begins), ["_key", "_bin"])
    in_order = F.struct(F.col(f"a_{start}").alias("t"), F.col(f"a_{order}").alias("o")) < F.struct(
        F.col(f"b_{start}").alias("t"), F.col(f"b_{order}").alias("o"))
    return (pairs.where((F.col(f"a_{party}") != F.col(f"b_{party}")) & in_order & (F.col(f"b_{start}") <= F.col(f"a_{end}") + gap))
            .select(*(F.struct(*(F.col(f"{mark}_{c}").alias(c) for c in rows.columns)).alias(name)
                      for mark, name in (("a", "earlier"), ("b", "later")))))
