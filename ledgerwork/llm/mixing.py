"""Mix sources to target weights by Poisson replication.

Each document is repeated a Poisson-distributed number of times whose mean is
the rate its source needs to reach its weight. The number comes from a hash of
the document, so a rerun, a retry or another partitioning draws the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwork.settings import checkpointed

# Poisson numbers of a larger mean are sums of draws with at most this mean.
MEAN_AT_ONCE = 16.0
# Beyond this count the rest of the distribution is under 1e-17 for that mean.
LARGEST_DRAW = 64
# A table of rates with at most this many sources is broadcast.
BROADCAST_SOURCES = 100_000


def _distribution(mean: Column) -> Column:
    """P(X <= 0), P(X <= 1), ... of a Poisson variable, as an array."""
    start = F.struct(F.exp(-mean).alias("p"), F.exp(-mean).alias("sum"), F.array(F.exp(-mean)).alias("all"))

    def add(done: Column, k: Column) -> Column:
        p = done["p"] * mean / k
        return F.struct(p.alias("p"), (done["sum"] + p).alias("sum"),
                        F.concat(done["all"], F.array(done["sum"] + p)).alias("all"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(LARGEST_DRAW)), start, add, lambda done: done["all"])


def repetition_rates(docs: DataFrame, weights: DataFrame | None, source_col: str, text_col: str,
                     total: float | None = None) -> DataFrame:
    """Per source: how often a document of it must occur on average to give the source its weight.

    ``weights`` holds (source, weight). Without it a source weighs the square
    root of its size, which lifts small sources and damps large ones. Sizes
    are bytes of text; ``total`` is the size of the mix, by default that of ``docs``.
    """
    sizes = docs.groupBy(F.col(source_col).alias("source")).agg(
        F.sum(F.octet_length(F.coalesce(text_col, F.lit("")))).cast("double").alias("size"))
    if weights is None:
        weighed = sizes.withColumn("weight", F.sqrt("size"))
    else:
        given = weights.groupBy(F.col("source").alias("of")).agg(F.sum("weight").cast("double").alias("weight"))
        weighed = sizes.join(given, F.col("source").eqNullSafe(F.col("of")), "left").drop("of")
    weighed = weighed.withColumn("weight", F.coalesce("weight", F.lit(0.0))).transform(checkpointed)
    sums = weighed.where("size > 0").agg(F.sum("size"), F.sum("weight")).first()
    size, weight = (total if total is not None else sums[0] or 0.0), sums[1] or 0.0
    rate = F.when(F.col("size") > 0, F.col("weight") / (weight or 1.0) * size / F.col("size")).otherwise(0.0)
    draws = F.greatest(F.lit(1), F.ceil(rate / MEAN_AT_ONCE)).cast("int")
    return (weighed.select("source", rate.alias("rate"), draws.alias("draws"))
            .withColumn("distribution", _distribution(F.col("rate") / F.col("draws"))))


def mix(docs: DataFrame, weights: DataFrame | None = None, id_col: str = "doc_id", text_col: str = "text",
        source_col: str = "source", total: float | None = None, seed: int = 0) -> DataFrame:
    """``docs`` repeated to the target weights and shuffled globally, with the copy's number.

    The number, from 0, is in column ``copy`` (``_copy`` if that name is
    taken, and so on). A null source is a source of its own; sources without a weight or
    without text do not occur. Rows with the same id and text are drawn alike. The order is that of
    a hash over all partitions, the same in each run with the same partition count.
    """
    name = "copy"
    while name in docs.columns:
        name = "_" + name
    rates = repetition_rates(docs, weights, source_col, text_col, total).transform(checkpointed)
    if rates.count() <= BROADCAST_SOURCES:
        rates = F.broadcast(rates)

    def draw(k: Column) -> Column:
        # 52 bits of the hash make an even number from 0 to 1.
        even = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("key"), k), 12) + F.lit(0.5)) / F.lit(2.0 ** 52)
        return F.size(F.filter("distribution", lambda p: p < even))

    count = F.aggregate(F.transform(F.sequence(F.lit(1), F.col("draws")), draw), F.lit(0), lambda a, b: a + b)
    return (docs.select(F.struct("*").alias("row"), F.col(source_col).alias("of"), F.xxhash64(id_col, text_col).alias("key"))
            .join(rates, F.col("of").eqNullSafe(F.col("source")))
            .withColumn("count", count).where("count > 0")
            .select("row", "key", F.explode(F.sequence(F.lit(0), F.col("count") - 1)).alias("copy"))
            .withColumn("place", F.xxhash64(F.lit(seed + 1), "key", "copy"))
            .repartition("place").sortWithinPartitions("place")
            .select("row.*", F.col("copy").alias(name)))
