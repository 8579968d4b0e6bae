"""Repeated passages by content-defined chunks: gear hash boundaries, digests, runs.

Texts are cut where a gear rolling hash of the last 16 bytes is lower than at
the places around, so a cut depends only on the text nearby and an insertion
moves no cut further on. Unlike cuts where the hash meets a mask, these also
come regularly, in text that repeats a few words over and over too. Chunks are
deduplicated by digest: the first copy in the document with the smallest id is
kept. Neighbouring chunks that an earlier document also has make up one repeated
passage, and so do those that the same document has further up.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerwork.llm.batches import text_slices
from ledgerwork.settings import checkpointed

# A cut has the lowest hash of this many bytes on either side.
AROUND = 20
NO_CUT = np.uint32(1 << 16)
# A passage of 50 words has some 250 characters or more. The chunks at its two
# ends reach outside it and differ, which leaves about half in shared chunks.
LEAST_CHARS = 120
# Fewer chunks than this can each make up more than one part in as many of all
# chunks. They are broadcast, so that their copies are not gathered in one task.
MOST_COMMON = 1000
SLICE_BYTES = 4 << 20
GEAR = np.random.default_rng(0).integers(0, 1 << 32, 256, np.uint32)


def lowest_before(values: np.ndarray, width: int) -> np.ndarray:
    """The lowest of the ``width`` values before each place."""
    lowest, span = np.append(np.full(width, NO_CUT), values), 1
    while span < width:
        step = min(span, width - span)
        lowest, span = np.minimum(lowest[:-step], lowest[step:]), span + step
    return lowest[:len(values)]


def cuts(data: np.ndarray) -> np.ndarray:
    """Ends of the chunks of UTF-8 bytes, the text's end included.

    Bit k of the gear hash depends on the last k + 1 bytes, so its lower 16
    bits look back 16 bytes. Cuts fall between characters. Of equal hashes
    closer than a chunk's least size the first counts, then the next far enough from it.
    """
    if not len(data):
        return np.empty(0, np.int64)
    gear = GEAR[data]
    for width in (1, 2, 4, 8):
        gear[width:] = gear[width:] + (gear[:-width] << np.uint32(width))
    begins = np.append((data[1:] & 0xC0) != 0x80, False)
    gear = np.where(begins, gear & np.uint32(0xFFFF), NO_CUT)
    around = np.minimum(lowest_before(gear, AROUND), lowest_before(gear[::-1], AROUND)[::-1])
    found = np.flatnonzero((gear <= around) & begins) + 1
    if (np.diff(found) < AROUND).any():
        kept = [-AROUND]
        for at in found.tolist():
            if at - kept[-1] >= AROUND:
                kept.append(at)
        found = np.array(kept[1:])
    return np.append(found, len(data))


def chunked(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per chunk of every text: id, start and end in characters, a 64-bit digest, and whether it came before.

    ``again`` tells whether the same text has an equal chunk further up.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(F.length("text") > 0)
    schema = T.StructType([T.StructField("id", rows.schema["id"].dataType), T.StructField("start", T.IntegerType()),
                           T.StructField("end", T.IntegerType()), T.StructField("digest", T.LongType()),
                           T.StructField("again", T.BooleanType())])

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches, "text", SLICE_BYTES):
            counts, starts, ends, digests, again = [], [], [], [], []
            for text in texts:
                raw = text.encode("utf-8", "surrogatepass")
                data = np.frombuffer(raw, np.uint8)
                at = cuts(data)
                chars = at if len(raw) == len(text) else np.cumsum((data & 0xC0) != 0x80)[at - 1]
                bounds = [0, *at.tolist()]
                own = np.array([xxhash.xxh3_64_intdigest(raw[a:b]) for a, b in zip(bounds, bounds[1:])], np.uint64)
                digests.append(own)
                again.append(np.ones(len(own), bool))
                again[-1][np.unique(own, return_index=True)[1]] = False
                counts.append(len(at))
                ends.append(chars)
                starts.append(np.append(0, chars[:-1]))
            ids = part.column("id").take(pa.array(np.repeat(np.arange(len(texts)), counts)))
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(np.concatenate(starts).astype(np.int32)), pa.array(np.concatenate(ends).astype(np.int32)),
                 pa.array(np.concatenate(digests).view(np.int64)), pa.array(np.concatenate(again))],
                names=["id", "start", "end", "digest", "again"])

    return rows.mapInArrow(cut, schema)


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      least_chars: int = LEAST_CHARS) -> DataFrame:
    """One row per passage that an earlier document has, or the same document further up: where, and which document.

    Columns: the id, ``start`` and ``end`` in characters of the repeated chunks
    (the passage may reach up to a chunk further on either side), and
    ``first_<id>``, the smallest id that has one of these chunks. Passages that the same
    document has further up have rows of their own, with its own id there, unless an
    earlier document has all of the passage too. Runs of repeated chunks under
    ``least_chars`` are left out. Repeated rows of one id count as one. Null texts have
    no chunks; rows with a null id are left out, as nothing tells which copy is first.
    """
    chunks = (chunked(docs, id_col, text_col).where(F.col("id").isNotNull())
              .withColumn("size", F.col("end") - F.col("start")).transform(checkpointed))
    key = ["digest", "size"]
    shared = (chunks.groupBy(key).agg(F.min("id").alias("first"), F.max("id").alias("last"), F.count("*").alias("copies"),
                                      F.max("again").alias("within"))
              .where((F.col("first") < F.col("last")) | F.col("within")).select(*key, "first", "copies").transform(checkpointed))
    common = F.col("copies") * MOST_COMMON > chunks.count()
    frequent = F.broadcast(shared.where(common).select(*key, "first"))
    copies = (chunks.join(frequent, key)
              .unionByName(chunks.join(frequent, key, "left_anti").join(shared.where(~common).select(*key, "first"), key)))
    earlier = F.col("first") < F.col("id")
    later = (copies.where(earlier | F.col("again")).select("id", "start", "end", "first", "again").distinct()
             .withColumn("own", F.explode(F.array_compact(F.array(F.when(earlier, False), F.when(F.col("again"), True))))))
    order = Window.partitionBy("id", "own").orderBy("start")
    begins = F.coalesce((F.lag("end").over(order) != F.col("start")).cast("int"), F.lit(1))
    return (later.withColumn("begins", begins).withColumn("run", F.sum("begins").over(order))
            .groupBy("id", "own", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"),
                                             F.min("first").alias("first"), F.min(earlier).alias("covered"))
            .where((F.col("end") - F.col("start") >= least_chars) & ~(F.col("own") & F.col("covered")))
            .select(F.col("id").alias(id_col), "start", "end",
                    F.when(F.col("own"), F.col("id")).otherwise(F.col("first")).alias(f"first_{id_col}")))
