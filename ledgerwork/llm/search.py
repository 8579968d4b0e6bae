"""Ranked lexical search: the best documents for each query, by the Best Position Algorithm.

A first pass over the documents counts, per document, the terms that occur in
queries. Each task then builds impact lists for its part of the documents: per
term, the documents from the highest impact down. A query reads its terms'
lists side by side. For every document met, direct accesses give its impact
and position in all the lists, so its score is final at once. A document not
met yet must lie behind the first unseen position of each list. These
positions can be far ahead of what was read in order, so their impacts add up
to a tight bound on its score. Reading stops once this bound is strictly below
the k-th best score. The best of all parts are then ranked together.

The score is a whole number: per query term, a weight that falls with the
share of documents holding the term, times a part that rises with its count in
the document and falls with the document's length.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerwork.llm.batches import text_slices
from ledgerwork.settings import checkpointed

# Runs of ASCII letters and digits and of all other characters beyond ASCII, in UTF-8.
TERM = re.compile(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
# Text of the queries that are searched for in one pass over the documents.
BLOCK_CHARS = 8_000_000
SLICE_BYTES = 4 << 20
# Term counts in one set of impact lists.
PART_COUNTS = 2_000_000
FIRST_DEPTH = 32


def terms(text: str) -> list[bytes]:
    """The terms of a text in order; only A to Z are put into lower case."""
    return TERM.findall(text.encode("utf-8", "surrogatepass").lower())


def _gathered(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Places start, start + 1, ... of each run, one run after the other."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


class ImpactLists:
    """Documents of one part, both as rows of terms and as lists by term from the highest impact down."""

    def __init__(self, term: np.ndarray, impact: np.ndarray, sizes: np.ndarray, terms: int):
        """``term`` and ``impact`` hold the rows of all documents, ``sizes`` the length of each row."""
        self.term, self.impact, self.sizes = term, impact, sizes
        self.rows = np.cumsum(sizes) - sizes
        document = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
        order = np.lexsort((-impact, term))
        self.document, self.listed = document[order], impact[order]
        self.position = np.empty(len(order), np.int64)
        self.position[order] = np.arange(len(order))
        self.bounds = np.searchsorted(term[order], np.arange(terms + 1))
        self.seen = np.zeros(len(order), bool)
        self.weight = np.zeros(terms, np.int64)

    def best(self, query: np.ndarray, weight: np.ndarray, k: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """The k best documents by score, then by number, and their scores; those under ``floor`` may be missing."""
        at, end = self.bounds[query], self.bounds[query + 1]
        some = (end > at) & (weight > 0)
        at, end, query, weight = at[some], end[some], query[some], weight[some]
        self.weight[query] = weight
        unseen, depth = at.copy(), FIRST_DEPTH
        met = np.zeros(len(self.sizes), bool)
        found, scores, marked = np.zeros(0, np.int64), np.zeros(0, np.int64), []
        while len(at):
            read = np.minimum(depth, end - at)
            new = np.unique(self.document[_gathered(at, read)])
            new = new[~met[new]]
            at, depth = at + read, 2 * depth
            if len(new):
                met[new] = True
                sizes = self.sizes[new]
                row = _gathered(self.rows[new], sizes)
                value = self.weight[self.term[row]]
                found = np.concatenate([found, new])
                scores = np.concatenate([scores, np.add.reduceat(value * self.impact[row], np.cumsum(sizes) - sizes)])
                marked.append(self.position[row[value > 0]])
                self.seen[marked[-1]] = True
                best = np.lexsort((found, -scores))[:k]
                found, scores = found[best], scores[best]
            for j in range(len(at)):
                rest = self.seen[unseen[j]:end[j]]
                ahead = int(rest.argmin()) if len(rest) else 0
                unseen[j] = end[j] if len(rest) and rest[ahead] else unseen[j] + ahead
            more = unseen < end
            bound = int((weight[more] * self.listed[unseen[more]]).sum())
            if not more.any() or bound < max(floor, int(scores[-1]) if len(scores) == k else 0):
                break
        self.weight[query] = 0
        for places in marked:
            self.seen[places] = False
        return found, scores


def _counted(rows: DataFrame, number: dict[bytes, int]) -> DataFrame:
    """(id, n, term, count) of every document with terms: how many it has, and which of ``number`` how often."""
    schema = T.StructType([T.StructField("id", rows.schema["id"].dataType), T.StructField("n", T.LongType()),
                           T.StructField("term", T.ArrayType(T.IntegerType(), False)),
                           T.StructField("count", T.ArrayType(T.IntegerType(), False))])
    shared = rows.sparkSession.sparkContext.broadcast(number)

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for part, texts in text_slices(batches, "text", SLICE_BYTES):
            n, keys = np.zeros(len(texts), np.int64), []
            for k, text in enumerate(texts):
                own = terms(text)
                n[k] = len(own)
                held = np.fromiter(map(known.get, own, repeat(-1)), np.int64, len(own))
                keys.append(held[held >= 0] + k * len(known))
            keys, times = np.unique(np.concatenate(keys), return_counts=True)
            stops = pa.array(np.searchsorted(keys, np.arange(len(texts) + 1) * len(known)), pa.int32())
            columns = [pa.ListArray.from_arrays(stops, pa.array(v, pa.int32())) for v in (keys % max(1, len(known)), times)]
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(n), *columns],
                                             names=["id", "n", "term", "count"]).filter(pa.array(n > 0))

    return rows.mapInArrow(counted, schema)


def _parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Documents of successive batches with a bounded number of term counts, in order of their ids."""
    waiting, size = [], 0

    def joined() -> pa.Table:
        table = pa.Table.from_batches(waiting).combine_chunks()
        return table.take(pc.sort_indices(table, sort_keys=[("id", "ascending")])).combine_chunks()

    for batch in batches:
        ends = np.cumsum(pc.list_value_length(batch.column("term")).to_numpy(zero_copy_only=False).astype(np.int64))
        at = 0
        while at < batch.num_rows:
            before = int(ends[at - 1]) if at else 0
            end = max(at + 1, int(np.searchsorted(ends, before + PART_COUNTS - size, "right")))
            waiting.append(batch.slice(at, end - at))
            size += int(ends[end - 1]) - before
            at = end
            if size >= PART_COUNTS or at < batch.num_rows:
                yield joined()
                waiting, size = [], 0
    if waiting:
        yield joined()


def _searched(counted: DataFrame, queries: list[Counter], holding: np.ndarray, documents: int, all_terms: int,
              k: int) -> DataFrame:
    """(query, id, score) of each task's best documents for every query."""
    weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(df) + 1))) for df in holding], np.int64)
    asked = [np.array(sorted(q), np.int64) for q in queries]
    times = [np.array([q[t] for t in own], np.int64) for q, own in zip(queries, asked)]
    shared = counted.sparkSession.sparkContext.broadcast((weight, asked, times))
    schema = T.StructType([T.StructField("query", T.IntegerType()), T.StructField("id", counted.schema["id"].dataType),
                           T.StructField("score", T.LongType())])

    def searched(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight, asked, times = shared.value
        floor = np.zeros(len(asked), np.int64)
        for part in _parts(batches):
            term, count = (part.column(c).chunk(0).flatten().to_numpy().astype(np.int64) for c in ("term", "count"))
            sizes = pc.list_value_length(part.column("term")).to_numpy().astype(np.int64)
            length = 75 + 25 * part.column("n").to_numpy() * documents // all_terms
            impact = 1_000_000_000 * count // (1000 * count + 12 * np.repeat(length, sizes))
            lists = ImpactLists(term, impact, sizes, len(weight))
            for q, (own, often) in enumerate(zip(asked, times)):
                found, scores = lists.best(own, often * weight[own], k, int(floor[q]))
                if len(found):
                    if len(found) == k:
                        floor[q] = max(floor[q], scores[-1])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(found), q), pa.int32()), part.column("id").take(pa.array(found)).chunk(0),
                         pa.array(scores)], names=["query", "id", "score"])

    return counted.where(F.size("term") > 0).mapInArrow(searched, schema).where("score > 0")


def search(docs: DataFrame, queries: DataFrame, id_col: str = "doc_id", text_col: str = "text",
           query_col: str = "item_id", query_text_col: str = "text", k: int = 20) -> DataFrame:
    """The ``k`` best documents of each query: its id, ``rank`` from 1, the document's id, and the score.

    Equal scores rank by ascending document id. Documents that share no term
    with a query score 0 and are not returned. Null and empty texts have no
    terms on either side. Repeated documents rank once each, repeated queries
    are answered once each, and other columns are ignored. All documents are
    searched for a bounded block of queries at a time.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    asked = queries.select(F.col(query_col).alias("item"), F.col(query_text_col).alias("text")).where(F.length("text") > 0)
    blocks = max(1, math.ceil((asked.agg(F.sum(F.length("text"))).first()[0] or 0) / BLOCK_CHARS))
    found = None
    for block in range(blocks):
        part = _answered(rows, asked.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block), k)
        found = part if found is None else found.unionByName(part)
    return found.select(F.col("item").alias(query_col), "rank", F.col("id").alias(id_col), "score")


def _answered(rows: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    spark = rows.sparkSession
    block = asked.collect()
    number: dict[bytes, int] = {}
    wanted = [Counter(number.setdefault(t, len(number)) for t in terms(r["text"])) for r in block]
    counted = _counted(rows, number).transform(checkpointed)
    documents, all_terms = counted.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = np.zeros(len(number), np.int64)
    for term, df in counted.select(F.explode("term").alias("term")).groupBy("term").count().collect():
        holding[term] = df
    best = _searched(counted, wanted, holding, documents, max(1, all_terms), k)
    order = (F.desc("score"), F.asc_nulls_last("id"))
    # First the best of some parts each, so that no task gets those of all parts for a query.
    groups = max(1, math.isqrt(counted.rdd.getNumPartitions()))
    some = Window.partitionBy("query", F.pmod(F.xxhash64("id"), F.lit(groups))).orderBy(*order)
    every = Window.partitionBy("query").orderBy(*order)
    top = (best.withColumn("rank", F.row_number().over(some)).where(F.col("rank") <= k)
           .withColumn("rank", F.row_number().over(every)).where(F.col("rank") <= k))
    items = spark.createDataFrame([(q, r["item"]) for q, r in enumerate(block)],
                                  T.StructType([T.StructField("query", T.IntegerType()), asked.schema["item"]]))
    return top.join(F.broadcast(items), "query").select("item", "rank", "id", "score")
