"""Lloyd's clustering with the columns of vectors and centroids dealt out over tasks.

Vectors are cut into column blocks. A task holds one block of some vectors and
only its slice of the centroids; it computes the exact squared distance of
these columns to every centroid. The blocks' distances are added per group of
vectors and the nearest centroid is taken. The choice goes back to the blocks,
where each column block sums its own columns by cluster and so updates its own
slice. All arithmetic is on integers, so results do not depend on how the
vectors are dealt out.

Vectors travel as tiles: some thousand vectors' columns as one numpy array.
Arrays are written byte by byte of significance, so that the empty high bytes
of small numbers compress well.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerwork.settings import checkpointed

TILE = 4096
BLOCK_COLUMNS = 32


def packed(values: np.ndarray) -> bytes:
    """Integers in the fewest bytes that hold them all: the number of bytes, then the lowest byte of all first."""
    low, high = (int(values.min()), int(values.max())) if values.size else (0, 0)
    width = next(w for w in (1, 2, 4, 8) if -(1 << 8 * w - 1) <= low and high < 1 << 8 * w - 1)
    return bytes([width]) + values.astype(f"<i{width}").reshape(-1, 1).view(np.uint8).T.tobytes()


def unpacked(data: bytes, *shape: int) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8, offset=1).reshape(data[0], -1)
    return planes.T.copy().view(f"<i{data[0]}").astype(np.int64).reshape(shape)


def whole_vectors(vectors: DataFrame, id_col: str, vector_col: str, dims: int, scale: int) -> DataFrame:
    """(id, v) of vectors with exactly ``dims`` finite components, as integers floor(scale * x)."""
    v = F.transform(F.col(vector_col), lambda x: x.cast("double"))
    kept = vectors.select(F.col(id_col).alias("id"), v.alias("v")).where(
        (F.size("v") == dims) & F.forall("v", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))))
    # Squared distances of such components fit 64 bits.
    largest = math.isqrt((1 << 61) // dims) // scale
    number = F.transform("v", lambda x: F.when(F.abs(x) <= largest, F.floor(scale * x)).otherwise(
        F.raise_error(F.lit(f"a component exceeds {largest}"))))
    return kept.select("id", number.alias("v"))


def first_centroids(whole: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors whose ids have the smallest salted hashes; equal ids in order of their values."""
    mark = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    rows = whole.select(mark.alias("mark"), "v").orderBy("mark", "v").limit(clusters).collect()
    return np.array([r["v"] for r in rows], np.int64)


def _tiles(whole: DataFrame, dims: int) -> DataFrame:
    """(tile, block, n, data) of each column block, and the ids as (tile, -1, n, ids)."""
    ids = T.ArrayType(whole.schema["id"].dataType)
    schema = T.StructType([T.StructField("tile", T.StringType()), T.StructField("block", T.IntegerType()),
                           T.StructField("n", T.IntegerType()), T.StructField("data", T.BinaryType()),
                           T.StructField("ids", ids)])

    def cut(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        partition = TaskContext.get().partitionId()
        count = 0
        for frame in frames:
            for at in range(0, len(frame), TILE):
                part = frame.iloc[at:at + TILE]
                values = np.stack(part["v"].to_numpy())
                name, count = f"{partition}-{count}", count + 1
                rows = [(name, k, len(part), packed(values[:, first:first + BLOCK_COLUMNS]), None)
                        for k, first in enumerate(range(0, dims, BLOCK_COLUMNS))]
                yield pd.DataFrame([*rows, (name, -1, len(part), None, part["id"].tolist())],
                                   columns=["tile", "block", "n", "data", "ids"])

    return whole.mapInPandas(cut, schema).transform(checkpointed)


def _nearest(blocks: DataFrame, centroids: np.ndarray) -> DataFrame:
    """(tile, n, cluster, distance) with packed arrays of each tile's nearest centroids and distances."""
    def distances(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for tile, block, n, data in zip(frame["tile"], frame["block"], frame["n"], frame["data"]):
                own = centroids[:, block * BLOCK_COLUMNS:(block + 1) * BLOCK_COLUMNS]
                values = unpacked(data, n, own.shape[1])
                partial = np.stack([np.square(values - c).sum(axis=1) for c in own])
                yield pd.DataFrame({"tile": [tile], "n": [n], "partial": [packed(partial)]})

    def least(frame: pd.DataFrame) -> pd.DataFrame:
        n = int(frame["n"].iloc[0])
        total = sum(unpacked(data, len(centroids), n) for data in frame["partial"])
        cluster = total.argmin(axis=0)
        return pd.DataFrame({"tile": frame["tile"].iloc[:1], "n": [n], "cluster": [packed(cluster)],
                             "distance": [packed(total[cluster, np.arange(n)])]})

    return (blocks.mapInPandas(distances, "tile string, n int, partial binary")
            .groupBy("tile").applyInPandas(least, "tile string, n int, cluster binary, distance binary"))


def _updated(blocks: DataFrame, nearest: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Centroids moved to the floored means of their vectors; each column block gives its own slice.

    The driver gets the slices only, which are as small as the centroids.
    """
    def sums(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[int, np.ndarray] = {}
        for frame in frames:
            for block, n, data, chosen in zip(frame["block"], frame["n"], frame["data"], frame["cluster"]):
                values, cluster = unpacked(data, n, -1), unpacked(chosen, n)
                total = found.setdefault(block, np.zeros((len(centroids), values.shape[1] + 1), np.int64))
                np.add.at(total, cluster, np.column_stack([values, np.ones(n, np.int64)]))
        yield pd.DataFrame([(b, k, row.tolist()) for b, total in found.items() for k, row in enumerate(total) if row[-1]],
                           columns=["block", "cluster", "sums"])

    chosen = blocks.join(nearest.select("tile", "cluster"), "tile").select("block", "n", "data", "cluster")
    moved = centroids.copy()
    parts = (chosen.mapInPandas(sums, "block int, cluster int, sums array<long>")
             .select("block", "cluster", F.posexplode("sums").alias("at", "value"))
             .groupBy("block", "cluster", "at").agg(F.sum("value").alias("value"))
             .groupBy("block", "cluster").agg(F.array_sort(F.collect_list(F.struct("at", "value"))).alias("sums")))
    for row in parts.collect():
        *total, count = (s["value"] for s in row["sums"])
        first = row["block"] * BLOCK_COLUMNS
        moved[row["cluster"], first:first + len(total)] = np.array(total) // count
    return moved


def cluster_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", dims: int = 64,
                    clusters: int = 40, rounds: int = 5, scale: int = 256,
                    seed: int = 2) -> tuple[DataFrame, np.ndarray]:
    """(id, cluster, distance) of every vector with ``dims`` finite components, and the centroids.

    Components count as integers floor(scale * x); one so large that squared
    distances could exceed 64 bits fails the job. The first centroids are the vectors whose ids have the smallest
    hashes, so a table of fewer vectors has fewer clusters. After ``rounds``
    moves each vector is in the cluster of its nearest centroid by squared
    distance, the first of equals. Null vectors and those with other lengths
    or null or infinite components are left out; repeated rows count each;
    other columns are ignored; an empty table gives no rows.
    """
    whole = whole_vectors(vectors, id_col, vector_col, dims, scale)
    centroids = first_centroids(whole, clusters, seed)
    tiles = _tiles(whole, dims)
    blocks = tiles.where("block >= 0").select("tile", "block", "n", "data")
    if len(centroids):
        for _ in range(rounds):
            centroids = _updated(blocks, _nearest(blocks, centroids).transform(checkpointed), centroids)
    ids = tiles.where("block < 0").select("tile", "ids")

    def numbers(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"tile": frame["tile"], "cluster": [unpacked(c, -1) for c in frame["cluster"]],
                                "distance": [unpacked(d, -1) for d in frame["distance"]]})

    found = _nearest(blocks, centroids).mapInPandas(numbers, "tile string, cluster array<long>, distance array<long>")
    rows = found.join(ids, "tile").select(F.explode(F.arrays_zip("ids", "cluster", "distance")).alias("r"))
    return rows.select(F.col("r.ids").alias(id_col), F.col("r.cluster").cast("int").alias("cluster"),
                       F.col("r.distance").alias("distance")), centroids
