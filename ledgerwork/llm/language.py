"""Language identification by prediction by partial matching (PPM).

For each language a tree of byte contexts up to a fixed length holds how often
each byte followed each context. The code length of a text is what an ideal
coder would spend on it with these frozen counts: a byte seen after the
longest known context costs the log of its share there, an unseen one costs
an escape to the next shorter context (escape method C), down to 8 bits for
any byte. The language with the shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerwork.llm.batches import text_slices
from ledgerwork.llm.keytable import KeyTable
from ledgerwork.settings import checkpointed

ORDER = 4
# Different texts of each language that the trees are counted from.
SAMPLE_PER_LANGUAGE = 400
# Different texts of all languages together; with many languages each has fewer.
# This bounds the trees' memory, whatever the number of languages.
MOST_TEXTS = 8000
# Languages whose trees share their nodes; each node has a cost for each of them.
GROUP = 16
HASHES = 1 << 40
BLOCK = 1 << 20
SLICE_BYTES = 4 << 20
UNKNOWN = "und"


def followed(data: np.ndarray, order: int) -> np.ndarray:
    """Each run of ``order`` bytes and the byte after it as one integer, at the last byte's place.

    Places without enough bytes before them hold meaningless values.
    """
    keys = data.astype(np.uint64)
    for back in range(1, order + 1):
        keys[back:] |= data[:-back].astype(np.uint64) << np.uint64(8 * back)
    return keys


class ContextTrees:
    """Frozen costs in bits of bytes and escapes, by context, for all languages."""

    def __init__(self, counts: pd.DataFrame, order: int = ORDER):
        """``counts``: lang, length (bytes in the gram), gram (as an integer), n."""
        self.order = order
        self.languages = sorted(counts["lang"].unique())
        column = {lang: k for k, lang in enumerate(self.languages)}
        every = np.arange(256, dtype=np.uint64)
        self.tables, self.costs, self.escapes = [], [], []
        for length in range(1, order + 2):
            rows = counts[counts["length"] == length]
            grams = rows["gram"].to_numpy(np.int64).view(np.uint64)
            keys = every if length == 1 else np.unique(grams)
            seen = np.zeros((len(keys), len(self.languages)))
            seen[np.searchsorted(keys, grams), rows["lang"].map(column).to_numpy(np.int64)] = rows["n"]
            contexts, context = np.unique(keys >> np.uint64(8), return_inverse=True)
            total, kinds = np.zeros((2, len(contexts), len(self.languages)))
            np.add.at(total, context, seen)
            np.add.at(kinds, context, seen > 0)
            with np.errstate(divide="ignore", invalid="ignore"):
                escape = np.where(total > 0, np.log2((total + kinds) / kinds), 0.0)
                cost = np.log2((total + kinds)[context] / seen)
            if length == 1:
                shorter = np.full(seen.shape, 8.0)
            else:
                shorter_keys = keys & np.uint64((1 << 8 * (length - 1)) - 1)
                shorter = self.costs[-1][self.tables[-1][0].find(shorter_keys)]
            self.tables.append((KeyTable(keys), KeyTable(contexts)))
            self.costs.append(np.where(seen > 0, cost, escape[context] + shorter).astype(np.float32))
            self.escapes.append(escape.astype(np.float32))

    def code_lengths(self, texts: list[bytes]) -> np.ndarray:
        """Bits that each language's tree spends on each text."""
        bits = np.zeros((len(texts), len(self.languages)))
        data = np.frombuffer(b"".join(texts), np.uint8)
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        starts = np.cumsum(sizes) - sizes
        for begin in range(0, len(data), BLOCK):
            back = min(begin, self.order)
            keys = followed(data[begin - back:begin + BLOCK], self.order)[back:]
            owner = np.searchsorted(starts, np.arange(begin, begin + len(keys)), "right") - 1
            before = np.minimum(np.arange(begin, begin + len(keys)) - starts[owner], self.order)
            left = np.arange(len(keys))
            spent = np.zeros((len(keys), len(self.languages)), np.float32)
            for order in range(self.order, -1, -1):
                here = left[before[left] >= order]
                gram = keys[here] & np.uint64((1 << 8 * (order + 1)) - 1)
                found = self.tables[order][0].find(gram)
                known = found >= 0
                spent[here[known]] += self.costs[order][found[known]]
                rest = here[~known]
                context = self.tables[order][1].find(gram[~known] >> np.uint64(8))
                spent[rest[context >= 0]] += self.escapes[order][context[context >= 0]]
                left = np.concatenate([rest, left[before[left] < order]])
            first = np.flatnonzero(np.diff(owner, prepend=-1))
            bits[owner[first]] += np.add.reduceat(spent, first, axis=0, dtype=np.float64)
        return bits


class LanguageTrees:
    """Context trees of any number of languages, in groups."""

    def __init__(self, counts: pd.DataFrame, order: int = ORDER):
        self.languages = sorted(counts["lang"].unique())
        group = counts["lang"].map({lang: k // GROUP for k, lang in enumerate(self.languages)})
        self.groups = [ContextTrees(own, order) for _, own in counts.groupby(group)]

    def code_lengths(self, texts: list[bytes]) -> np.ndarray:
        """Bits that each language's tree spends on each text."""
        return np.hstack([trees.code_lengths(texts) for trees in self.groups])


def learn(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", order: int = ORDER,
          per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageTrees | None:
    """Trees from at most ``per_language`` different texts of each language; None if there is no labelled text.

    With more than ``MOST_TEXTS`` / ``per_language`` languages each has an equal
    share of ``MOST_TEXTS``, and one text at least.

    The sample is that with the smallest hashes of the text, whatever the
    partitioning. A first cut at twice the share needed leaves few texts to rank.
    """
    labelled = (docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
                .where(F.col("lang").isNotNull() & (F.length("text") > 0))
                .withColumn("pick", F.pmod(F.xxhash64("text"), F.lit(HASHES))))
    sizes = (labelled.select("lang", "pick").distinct().groupBy("lang").agg(F.count("*").alias("size"))
             .transform(checkpointed))
    per_language = min(per_language, max(1, MOST_TEXTS // max(1, sizes.count())))
    pick = Window.partitionBy("lang").orderBy("pick")
    sample = (labelled.join(F.broadcast(sizes), "lang")
              .where(F.col("pick") < 2.0 * HASHES * per_language / F.col("size"))
              .select("lang", "text", "pick").distinct()
              .withColumn("place", F.row_number().over(pick)).where(F.col("place") <= per_language)
              .select("lang", "text"))

    def count(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for lang, text in zip(frame["lang"], frame["text"]):
                data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
                keys = followed(data, order)
                for length in range(1, order + 2):
                    grams, n = np.unique(keys[length - 1:] & np.uint64((1 << 8 * length) - 1), return_counts=True)
                    yield pd.DataFrame({"lang": lang, "length": length, "gram": grams.view(np.int64), "n": n})

    counts = (sample.mapInPandas(count, "lang string, length int, gram long, n long")
              .groupBy("lang", "length", "gram").agg(F.sum("n").alias("n")).toArrow().to_pandas())
    return LanguageTrees(counts, order) if len(counts) else None


def identify(docs: DataFrame, trees: LanguageTrees | None, id_col: str = "doc_id",
             text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``lang_pred`` and ``score``, the share of the best language.

    The score is the posterior of the language given equal priors. Texts that
    are null or have no letter get ``und`` and 0, as do all if nothing was
    learnt. Ties go to the first language by name. Repeated rows are answered
    once each; no other column of ``docs`` is read.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.when(F.col(text_col).rlike(r"\p{L}"), F.col(text_col))
                       .otherwise("").alias("text"))
    schema = T.StructType([T.StructField("id", rows.schema["id"].dataType), T.StructField("lang_pred", T.StringType()),
                           T.StructField("score", T.DoubleType())])
    shared = rows.sparkSession.sparkContext.broadcast(trees)

    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches, "text", SLICE_BYTES):
            names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
            if shared.value is not None:
                bits = shared.value.code_lengths([t.encode("utf-8", "surrogatepass") for t in texts])
                best = bits.argmin(axis=1)
                share = 1 / np.exp2(np.maximum(bits.min(axis=1, keepdims=True) - bits, -1000)).sum(axis=1)
                names = [shared.value.languages[k] if t else UNKNOWN for k, t in zip(best, texts)]
                scores = np.where([bool(t) for t in texts], share, 0.0)
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(names, pa.string()), pa.array(scores)],
                                             names=["id", "lang_pred", "score"])

    return rows.mapInArrow(scored, schema).select(F.col("id").alias(id_col), "lang_pred", "score")
