"""Connected components of a bipartite link table, as iterated DataFrame joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwork.settings import checkpointed


def linked_components(links: DataFrame, node: str, via: str) -> DataFrame:
    """Label each ``node`` with the smallest node reachable through shared ``via`` values.

    ``links`` holds (node, via) pairs. Each round sends every node's label to
    its via values (minimum per via) and back (minimum per node): two
    partially aggregated shuffles over the distinct links. Then each node
    jumps to its label's label, which roughly halves the remaining distance
    along a chain, so long chains need few rounds. Rounds repeat until no
    label changes, so chains of any length are followed; labels only
    decrease and always name a node of the same component, so this ends with
    the component's smallest node. Labels are checkpointed each round to
    keep the lineage short and survive lost executors.
    """
    edges = links.select(F.col(node).alias("n"), F.col(via).alias("v")).distinct().transform(checkpointed)
    labels = edges.select("n").distinct().withColumn("label", F.col("n")).transform(checkpointed)
    while True:
        via_min = (edges.join(labels, "n").groupBy("v").agg(F.min("label").alias("vl")))
        spread = edges.join(via_min, "v").groupBy("n").agg(F.min("vl").alias("label"))
        hop = spread.select(F.col("n").alias("label"), F.col("label").alias("hop"))
        new = (spread.join(hop, "label", "left")
               .select("n", F.least(F.col("label"), F.coalesce("hop", "label")).alias("label"))
               .transform(checkpointed))
        changed = (new.join(labels.withColumnRenamed("label", "old"), "n")
                   .where(F.col("label") < F.col("old")).limit(1).count())
        labels = new
        if changed == 0:
            break
    return labels.select(F.col("n").alias(node), F.col("label").alias("component"))
