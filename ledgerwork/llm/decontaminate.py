"""Benchmark passages in documents: q-gram counts in diagonal bands, then banded alignment.

The q-gram lemma, for q-grams taken side by side from a passage: an edit spoils
at most one of them, so a region that holds the passage with at most k edits
shares all but k of its q-grams, on diagonals (document position minus passage
position) at most k apart. Shared q-grams are counted in overlapping bands of
diagonals; only regions that reach this bound are aligned, within the band. So
no occurrence within the edit budget is missed.

Documents may quote only part of a passage. Longer passages are therefore also
searched for in overlapping parts, with the same bound and alignment but fewer
edits; parts share their q-grams with the passage, so this takes few more lookups.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerwork.llm.batches import text_slices
from ledgerwork.llm.keytable import KeyTable

Q = 8
EDIT_RATE = 0.1
# Characters in a part: a third of the passage within these limits. Parts start
# every half of that, so half a passage of usual length holds a whole part.
SHORTEST_PART, LONGEST_PART = 64, 256
PART_EDIT_RATE = 0.05
# Benchmark text searched in one pass over the documents; a larger benchmark takes more passes.
BLOCK_CHARS = 8_000_000
SLICE_BYTES = 2 << 20
HITS_AT_ONCE = 4_000_000
EDIT = np.int64(1) << 40


def _folding() -> np.ndarray:
    """Code point to its lower case where that is one character, any white space to a blank."""
    fold = np.arange(0x110000, dtype=np.uint32)
    for code in range(0x3000):
        char = chr(code)
        fold[code] = 32 if char.isspace() else ord(char.lower()) if len(char.lower()) == 1 else code
    return fold


FOLD = _folding()


def folded(text: str) -> np.ndarray:
    return FOLD[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)]


def grams(codes: np.ndarray) -> np.ndarray:
    """Each run of 8 characters as one integer, of which every character gives a byte."""
    g = codes.astype(np.uint8).astype(np.uint64)
    for width in (1, 2, 4):
        g = g[:-width] | (g[width:] << np.uint64(8 * width)) if len(g) > width else g[:0]
    return g


def parts_of(codes: np.ndarray) -> list[np.ndarray]:
    """Overlapping parts of a passage that start at its q-grams; none of a short one."""
    size = min(LONGEST_PART, max(SHORTEST_PART, len(codes) // 3)) // Q * Q
    step = size // 2 // Q * Q
    return [codes[at:at + size] for at in range(0, len(codes) - size + 1, step)] if len(codes) >= size + step else []


class Passages:
    """A block of benchmark passages and their parts with an index of their q-grams."""

    def __init__(self, texts: list[str], edit_rate: float):
        whole = [folded(t) for t in texts]
        parts = [(k, part) for k, codes in enumerate(whole) for part in parts_of(codes)]
        self.codes = whole + [part for _, part in parts]
        self.items = len(texts)
        self.item = [*range(len(texts)), *(k for k, _ in parts)]
        self.size = np.array([len(c) for c in self.codes], np.int64)
        blocks = self.size // Q
        edit_rate = np.where(np.arange(len(self.codes)) < len(texts), edit_rate, min(edit_rate, PART_EDIT_RATE))
        # Two shared q-grams at least, which leaves short passages fewer edits than the rate.
        self.budget = np.minimum((edit_rate * self.size).astype(np.int64), np.maximum(0, blocks - 2))
        self.least = blocks - self.budget
        every = [grams(c)[::Q] for c in self.codes]
        owner = np.repeat(np.arange(len(self.codes)), [len(g) for g in every])
        place = np.concatenate([Q * np.arange(len(g)) for g in every] or [np.empty(0, np.int64)])
        flat = np.concatenate(every or [np.empty(0, np.uint64)])
        order = np.argsort(flat, kind="stable")
        self.owner, self.place = owner[order], place[order]
        keys, self.first, self.count = np.unique(flat[order], return_index=True, return_counts=True)
        self.table = KeyTable(keys)
        self.step = self.budget + 1

    def regions(self, codes: np.ndarray) -> Iterator[tuple[int, int]]:
        """(passage, band) pairs of a text whose shared q-grams reach the bound."""
        key = self.table.find(grams(codes))
        at = np.flatnonzero(key >= 0)
        if not len(at):
            return
        key = key[at]
        many = self.count[key]
        ends = np.cumsum(many)
        bands = len(codes) + int(self.size.max()) + 2
        found: list[tuple[np.ndarray, np.ndarray]] = []
        begin = 0
        while begin < len(at):
            end = max(begin + 1, int(np.searchsorted(ends, (ends[begin - 1] if begin else 0) + HITS_AT_ONCE, "right")))
            n = many[begin:end]
            hit = np.repeat(self.first[key[begin:end]] - np.cumsum(n) + n, n) + np.arange(n.sum())
            owner = self.owner[hit]
            diagonal = np.repeat(at[begin:end], n) - self.place[hit] + self.size[owner]
            found.append(np.unique(owner * bands + diagonal // self.step[owner], return_counts=True))
            begin = end
        cells, shared = found[0]
        if len(found) > 1:
            cells, where = np.unique(np.concatenate([c for c, _ in found]), return_inverse=True)
            shared = np.bincount(where, np.concatenate([n for _, n in found])).astype(np.int64)
        # A band is a cell and the one before it, so that bands overlap by half.
        before = shared[:-1].copy()
        shared[1:] += np.where(cells[1:] == cells[:-1] + 1, before, 0)
        full = np.flatnonzero(shared >= np.maximum(1, self.least[cells // bands]))
        for cell in cells[full[np.argsort(-shared[full], kind="stable")]]:
            yield int(cell // bands), int(cell % bands)

    def align(self, codes: np.ndarray, passage: int, band: int) -> tuple[int, int, int] | None:
        """Best (edits, start, end) of a passage on the band's diagonals, if within its budget.

        Each cell holds the edits and, below them, where the occurrence starts.
        """
        item, budget = self.codes[passage], int(self.budget[passage])
        step = budget + 1
        low = (band - 1) * step - len(item) - budget
        diagonals = np.arange(low, low + 2 * step + 2 * budget)
        text = np.full(len(diagonals) + len(item), 0xFFFFFFFF, np.uint32)
        inside = slice(max(0, -low), max(0, min(len(text), len(codes) - low)))
        text[inside] = codes[max(0, low):][:inside.stop - inside.start]
        ramp = np.arange(len(diagonals)) * EDIT
        cost = np.maximum(diagonals, 0)
        for row, char in enumerate(item):
            keep = cost + np.where(text[row:row + len(cost)] == char, 0, EDIT)
            keep[:-1] = np.minimum(keep[:-1], cost[1:] + EDIT)
            cost = np.minimum.accumulate(keep - ramp) + ramp
            if row % 16 == 0 and cost.min() >= (budget + 1) * EDIT:
                return None
        best = int(cost.argmin())
        edits, start = divmod(int(cost[best]), int(EDIT))
        return (edits, start, min(len(codes), int(diagonals[best]) + len(item))) if edits <= budget else None

    def find(self, text: str) -> list[tuple[int, int, int, int, bool]]:
        """(item, start, end, edits, whether it is whole) of each item's best occurrence in the text."""
        codes = folded(text)
        best: dict[int, tuple[bool, int, int, int]] = {}
        for passage, band in self.regions(codes):
            item, partial = self.item[passage], passage >= self.items
            known = best.get(item, (True, math.inf))
            # Nothing beats a whole occurrence but one with fewer edits.
            if (partial, 0) < known[:2] and (found := self.align(codes, passage, band)) and (partial, *found) < known:
                best[item] = (partial, *found)
        return [(p, start, end, edits, not partial) for p, (partial, edits, start, end) in sorted(best.items())]


def find_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text",
                  edit_rate: float = EDIT_RATE) -> DataFrame:
    """One row per document and benchmark item found in it: ids, start, end, edits, whole.

    An item is found where its whole text occurs with edits of at most
    ``edit_rate`` of its length; case and kinds of white space do not count.
    The row gives one occurrence with the fewest edits, in characters with the
    end exclusive. Where no whole item occurs but a part of about a third of it
    (64 to 256 characters) with half as many edits, the row gives the best such
    part and ``whole`` is false. Items under 8 characters and null
    texts match nothing. Repeated rows on either side give repeated rows. The
    benchmark is read to the executors in blocks of bounded size.
    """
    items = benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text")).where(
        F.length("text") >= Q)
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / BLOCK_CHARS))
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    schema = T.StructType([T.StructField("id", rows.schema["id"].dataType),
                           T.StructField("item", items.schema["item"].dataType),
                           T.StructField("start", T.LongType()), T.StructField("end", T.LongType()),
                           T.StructField("edits", T.LongType()), T.StructField("whole", T.BooleanType())])
    found = None
    for k in range(blocks):
        block = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == k).toArrow()
        part = _scan(rows, block, edit_rate, schema)
        found = part if found is None else found.unionByName(part)
    return found.select(F.col("id").alias(id_col), F.col("item").alias("item_id"), "start", "end", "edits", "whole")


def _scan(rows: DataFrame, block: pa.Table, edit_rate: float, schema: T.StructType) -> DataFrame:
    shared = rows.sparkSession.sparkContext.broadcast((block.column("item").to_pylist(), block.column("text").to_pylist()))

    def scanned(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, texts = shared.value
        passages = Passages(texts, edit_rate)
        for part, documents in text_slices(batches, "text", SLICE_BYTES):
            hits = [(k, names[p], *found) for k, text in enumerate(documents) for p, *found in passages.find(text)]
            if hits:
                k, item, *found = zip(*hits)
                ids = part.column("id").take(pa.array(k))
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(item, block.schema.field("item").type), *map(pa.array, found)],
                    names=["id", "item", "start", "end", "edits", "whole"])

    return rows.mapInArrow(scanned, schema)


def without_benchmark(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      **options) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item or a part of one; columns and other rows stay as they are.

    Null and empty texts stay, as do all rows if the benchmark is empty. Of
    repeated rows all stay or all go.
    """
    whole = docs.select(F.struct("*").alias("row"), F.xxhash64(id_col, text_col).alias("place"), text_col)
    hit = (find_passages(whole, benchmark, "place", text_col, **options)
           .select(F.col("place").alias("hit")).distinct())
    return whole.join(hit, F.col("place") == F.col("hit"), "left_anti").select("row.*")
