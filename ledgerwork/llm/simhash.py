"""SimHash near-duplicates: exact comparison of 64-bit fingerprints in tiles.

Every pair of fingerprints within the bit distance is found. A pair that
differs in fewer bits than the fingerprint has quarters agrees in one whole
quarter, so fingerprints meet in tiles cut by the value of each quarter; that
keeps the work near-linear and loses no pair. Within a tile all pairs are
compared with numpy exclusive-or and bit counts. A range of values that holds
too many fingerprints for one tile is cut further by population count, and
pairs of its tiles whose population counts differ by more than the distance
are skipped, as no pair in them can be close enough.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerwork.llm.batches import text_slices
from ledgerwork.operators.graph import linked_components
from ledgerwork.settings import checkpointed

QUARTERS = 4
QUARTER_BITS = 16
TILE = 1024
SLICE_BYTES = 8 << 20
HASH_SEED = 42


def fingerprint(text: str, words: int) -> int:
    """Signed 64-bit SimHash of a text's word shingles; 0 for a text without words.

    A-Z count as a-z. A text of fewer words makes one shingle of them all.
    """
    tokens = text.encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return 0
    grams = zip(*(tokens[k:] for k in range(words))) if len(tokens) >= words else [tokens]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(g), HASH_SEED) for g in grams), np.uint64)
    ones = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 255 * 64):
        part = hashes[k:k + 255 * 64]
        bits = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        # Sums of 255 bits fit a byte, which keeps the first pass fast.
        ones += np.add.reduceat(bits, np.arange(0, len(part), 255), axis=0, dtype=np.uint8).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, words: int = 3, text_col: str = "text") -> DataFrame:
    """``docs`` without its text and with a column ``mark``, the text's fingerprint (null: as empty)."""
    rows = docs.withColumn(text_col, F.coalesce(text_col, F.lit("")))
    keep = [c for c in docs.columns if c != text_col]
    schema = T.StructType([*(rows.schema[c] for c in keep), T.StructField("mark", T.LongType())])

    def marked(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches, text_col, SLICE_BYTES):
            marks = pa.array([fingerprint(t, words) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in keep), marks], names=[*keep, "mark"])

    return rows.mapInArrow(marked, schema)


def hubs(marks: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of a tile with a close neighbour, and the smallest one each reaches."""
    marks = np.unique(marks)
    bits = marks.view(np.uint64)
    near = np.empty((len(marks), len(marks)), bool)
    for k in range(0, len(marks), 64):
        near[k:k + 64] = np.bitwise_count(bits[k:k + 64, None] ^ bits[None, :]) <= distance
    linked = np.flatnonzero(near.sum(axis=1) > 1)
    near = near[np.ix_(linked, linked)]
    labels = np.arange(len(linked))
    while len(linked):
        least = np.where(near, labels, len(labels)).min(axis=1)
        least = least[least]
        if (least == labels).all():
            break
        labels = least
    return marks[linked], marks[linked][labels]


def close_links(marks: DataFrame, distance: int, tile: int = TILE) -> DataFrame:
    """Links (mark, hub) that connect the distinct ``marks`` within ``distance`` bits.

    Fingerprints linked in a tile all point to one hub, so a large group of
    near copies gives one row per fingerprint and tile, not all its pairs.
    """
    if not 0 <= distance < QUARTERS:
        raise ValueError(f"distance must be from 0 to {QUARTERS - 1}")
    ranges = max(1, min(1 << QUARTER_BITS, math.ceil(marks.count() / tile)))
    quarters = F.array(*(F.shiftrightunsigned("mark", QUARTER_BITS * k).bitwiseAND((1 << QUARTER_BITS) - 1)
                         for k in range(QUARTERS)))
    spread = (marks.select("mark", F.posexplode(quarters).alias("quarter", "value"))
              .select("mark", "quarter", F.floor(F.col("value") * ranges / (1 << QUARTER_BITS)).alias("range"),
                      F.bit_count("mark").alias("ones")))
    crowd = F.sum("count").over(Window.partitionBy("quarter", "range"))
    sizes = (spread.groupBy("quarter", "range", "ones").count()
             .select("quarter", "range", "ones", (crowd > 2 * tile).alias("split"),
                     F.ceil(F.col("count") / tile).alias("pieces")))
    tiles = (spread.join(sizes, ["quarter", "range", "ones"])
             .groupBy("quarter", "range", F.when(F.col("split"), F.col("ones")).alias("ones"),
                      F.when(F.col("split"), F.pmod(F.xxhash64("mark"), "pieces")).alias("piece"))
             .agg(F.collect_list("mark").alias("marks"))
             .where((F.size("marks") > 1) | F.col("ones").isNotNull())
             .transform(checkpointed))
    cut = tiles.where(F.col("ones").isNotNull())
    names = cut.select("quarter", "range", "ones", "piece")
    other = names.select("quarter", "range", F.col("ones").alias("ones2"), F.col("piece").alias("piece2"))
    pairs = (names.join(other, ["quarter", "range"])
             .where((F.col("ones2") - F.col("ones")).between(0, distance)
                    & (F.struct("ones", "piece") < F.struct("ones2", "piece2"))))
    second = cut.select("quarter", "range", F.col("ones").alias("ones2"), F.col("piece").alias("piece2"),
                        F.col("marks").alias("marks2"))
    crossed = (pairs.join(cut, ["quarter", "range", "ones", "piece"])
               .join(second, ["quarter", "range", "ones2", "piece2"])
               .select(F.concat("marks", "marks2").alias("marks")))

    def linked(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for found in frame["marks"]:
                marks_, hubs_ = hubs(np.asarray(found, np.int64), distance)
                if len(marks_):
                    yield pd.DataFrame({"mark": marks_, "hub": hubs_})

    return (tiles.select("marks").unionByName(crossed)
            .mapInPandas(linked, "mark long, hub long").distinct())


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    words: int = 3, distance: int = 3) -> DataFrame:
    """One row per document: its id, fingerprint, and the component it belongs to.

    Documents whose fingerprints differ in at most ``distance`` bits are
    linked; ``component_id`` is the smallest id reachable over links. Texts
    that are null or without words have fingerprint 0 and are linked like any
    other. Repeated rows give repeated rows; a null id counts only if its
    component has no other. Other columns of ``docs`` are ignored.
    """
    marked = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
              .transform(lambda d: fingerprints(d, words)).transform(checkpointed))
    return (with_component(marked, distance, F.min("id"))
            .select(F.col("id").alias(id_col),
                    F.lower(F.lpad(F.hex("mark"), 16, "0")).alias("fingerprint"),
                    F.col("first").alias("component_id")))


def with_component(marked: DataFrame, distance: int, least: F.Column) -> DataFrame:
    """``marked`` with ``first``, the aggregate ``least`` over the row's component."""
    marks = marked.groupBy("mark").agg(least.alias("id")).transform(checkpointed)
    groups = linked_components(close_links(marks.select("mark"), distance), "mark", "hub")
    labelled = marks.join(groups, "mark", "left").withColumn("component", F.coalesce("component", "mark"))
    firsts = labelled.join(labelled.groupBy("component").agg(F.min("id").alias("first")), "component")
    return marked.join(firsts.select("mark", "first"), "mark")


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     words: int = 3, distance: int = 3) -> DataFrame:
    """``docs`` with one document of each component of near-duplicates: that with the smallest id.

    Null ids come last; of rows with the same id and text one is kept. All
    columns are returned as they were.
    """
    order = F.struct(F.col("id").isNull().alias("no_id"), "id", "text_hash")
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"),
                       F.xxhash64(text_col).alias("text_hash"))
    marked = (docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"),
                          F.col(text_col).alias("text"))
              .transform(lambda d: fingerprints(d, words)).transform(checkpointed))
    kept = (with_component(marked.withColumn("order", order), distance, F.min("order"))
            .select("first.id", "first.text_hash").distinct()
            .select(F.col("id").alias("kept_id"), F.col("text_hash").alias("kept_hash")))
    return (rows.join(kept, F.col("id").eqNullSafe(F.col("kept_id")) & (F.col("text_hash") == F.col("kept_hash")))
            .dropDuplicates(["id", "text_hash"]).select("row.*"))
