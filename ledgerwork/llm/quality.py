"""Quality rules whose cutoffs are certified on labelled documents.

Counts of symbols, repeated lines and repeated word windows are built-in
column expressions. The rates made of them add up to one score per document,
and a document is rejected when its score exceeds the cutoff of its stratum.
Cutoffs are tested from the loosest to the strictest: an exact binomial test
on labelled good documents must show that a cutoff rejects few of them, and the
first that fails ends the series. Tests in a fixed order need no correction
among themselves, so a stratum takes few labels; the error probability is
shared among the strata, so the limit holds for all of them at once.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwork.settings import checkpointed

BLANKS = r"[ \t\n\x0B\f\r]"
SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 8
LEAST_WORDS = 20

# What each rate counts in the score: 1 stands for a symbol in ten words, half of
# all lines repeated, or a quarter of all words in repeated windows. They were set with
# labelled sample documents in view, so the certified limit is exact only for other labels.
WEIGHTS = {"symbol_rate": 10.0, "dup_line_rate": 2.0, "repeat_rate": 4.0}
# Cutoffs of the score in the order of their tests.
CUTOFFS = [20.0, 14.0, 10.0, 7.0, 5.0, 3.5, 2.5, 1.8, 1.3, 1.0, 0.7, 0.5]
# Share of a stratum's good documents that may be rejected, and the probability
# that the cutoff of any stratum exceeds it.
FALSE_REJECTION = 0.02
ERROR = 0.05
# A table of cutoffs with at most this many strata is broadcast.
BROADCAST_STRATA = 10_000


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, also where the body's lambdas use it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def repeated_words(words: Column) -> Column:
    """Number of words in 8-word windows that occur at least twice in the array."""
    def windows(hashes: Column) -> Column:
        places = F.sequence(F.lit(1), F.size(hashes) - (WINDOW_WORDS - 1))
        return F.transform(places, lambda k: F.xxhash64(F.slice(hashes, k, WINDOW_WORDS)))

    def covered(marks: Column) -> Column:
        ordered = F.array_sort(F.transform(marks, lambda mark, k: F.struct(mark.alias("mark"), k.alias("at"))))
        twice = _let(ordered, lambda s: F.filter(s, lambda x, k: (
            (x["mark"] == F.get(s, k - 1)["mark"]).eqNullSafe(F.lit(True))
            | (x["mark"] == F.get(s, k + 1)["mark"]).eqNullSafe(F.lit(True)))))
        start = F.struct(F.lit(-WINDOW_WORDS).alias("at"), F.lit(0).alias("n"))
        return F.aggregate(
            F.array_sort(F.transform(twice, lambda x: x["at"])), start,
            lambda done, at: F.struct(at.alias("at"), (done["n"] + F.least(F.lit(WINDOW_WORDS), at - done["at"])).alias("n")),
            lambda done: done["n"])

    repeats = _let(_let(F.transform(words, lambda w: F.xxhash64(w)), windows), lambda marks: F.when(
        F.size(F.array_distinct(marks)) < F.size(marks), covered(marks)).otherwise(0))
    return F.when(F.size(words) > WINDOW_WORDS, repeats).otherwise(0).cast("long")


def measured(rows: DataFrame, text: str) -> DataFrame:
    """``rows`` with a struct ``m`` of counts of the text column, their score, and the fixed rules' verdict."""
    value = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(value, "\n"), lambda line: line.rlike(r"[^ \t\n\x0B\f\r]"))
    counts = (rows.withColumn("_words", F.filter(F.split(value, BLANKS + "+"), lambda w: w != ""))
              .withColumn("_lines", lines)
              .withColumn("_n", F.struct(
                  F.size("_words").cast("long").alias("n_words"),
                  F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
                  (F.length(value) - F.length(F.translate(value, SYMBOLS, ""))).cast("long").alias("n_symbols"),
                  (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
                  repeated_words(F.col("_words")).alias("n_repeat_words"),
                  F.size("_lines").alias("n_lines"))))
    n = F.col("_n")
    words = F.greatest(n["n_words"], F.lit(1))
    rates = {"symbol_rate": n["n_symbols"] / words, "dup_line_rate": n["n_dup_lines"] / F.greatest(n["n_lines"], F.lit(1)),
             "repeat_rate": n["n_repeat_words"] / words}
    score = sum(weight * rates[name] for name, weight in WEIGHTS.items())
    failed = (n["n_words"] < LEAST_WORDS) | (100 * n["n_repeat_words"] > 30 * n["n_words"])
    # As the output of a generator, the struct is computed once, however many later steps use it.
    return counts.select(*(F.col(f"`{c}`") for c in rows.columns),
                         F.explode(F.array(F.struct("_n.*", score.alias("score"), failed.alias("base_failed")))).alias("m"))


def _allowed_rejections(n: Column, share: float, error: float) -> Column:
    """Most rejections among ``n`` that still show a true share of at most ``share``; -1 if none do.

    That is the largest x with P(Binomial(n, share) <= x) <= error, summed in logarithms.
    """
    odds = math.log(share / (1 - share))
    none = n * math.log1p(-share)
    start = F.struct(none.alias("term"), none.alias("sum"),
                     F.when(none <= math.log(error), 0).otherwise(-1).cast("long").alias("most"))

    def add(done: Column, k: Column) -> Column:
        term = done["term"] + F.log((n - k + 1) / k) + odds
        top = F.greatest(term, done["sum"])
        total = top + F.log(F.exp(term - top) + F.exp(done["sum"] - top))
        return F.struct(term.alias("term"), total.alias("sum"),
                        F.when(total <= math.log(error), k).otherwise(done["most"]).alias("most"))

    upto = F.greatest(F.lit(1), F.ceil(n * share)).cast("long")
    return F.aggregate(F.sequence(F.lit(1).cast("long"), upto), start, add, lambda done: done["most"])


def certified_cutoffs(good: DataFrame, false_rejection: float = FALSE_REJECTION, error: float = ERROR) -> DataFrame:
    """(stratum, cutoff): the strictest certified cutoff, null where not even the loosest is.

    ``good`` holds (stratum, score) of labelled good documents that pass the fixed rules.
    """
    above = F.array(*(F.count_if(F.col("score") > cutoff) for cutoff in CUTOFFS))
    counts = good.groupBy("stratum").agg(F.count("*").alias("n"), above.alias("above")).transform(checkpointed)
    allowed = _allowed_rejections(F.col("n"), false_rejection, error / max(1, counts.count()))
    # Stricter cutoffs reject no fewer, so those that pass are the first ones.
    passed = _let(allowed, lambda most: F.size(F.filter("above", lambda rejected: rejected <= most)))
    return counts.select("stratum", F.get(F.array(*map(F.lit, CUTOFFS)), passed - 1).alias("cutoff"))


def good_scores(marked: DataFrame, labels: DataFrame, id_col: str, label_col: str = "quality") -> DataFrame:
    """(stratum, score) of every document labelled good (1) that passes the fixed rules.

    ``marked`` holds id, stratum and ``m``. Of repeated labels the highest counts.
    """
    good = (labels.groupBy(F.col(id_col).alias("good_id")).agg(F.max(label_col).alias("good"))
            .where((F.col("good") == 1) & F.col("good_id").isNotNull()).select("good_id"))
    # Labels may be as many as documents, so they are merged, never broadcast.
    return (marked.where(~F.col("m.base_failed")).select("id", "stratum", "m.score")
            .join(good.hint("merge"), F.col("id") == F.col("good_id")).select("stratum", "score"))


def with_verdict(marked: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """``marked`` with ``kept``: passes the fixed rules and does not exceed its stratum's cutoff."""
    side = cutoffs.select(F.col("stratum").alias("of"), "cutoff").transform(checkpointed)
    if side.count() <= BROADCAST_STRATA:
        side = F.broadcast(side)
    return (marked.join(side, F.col("stratum").eqNullSafe(F.col("of")), "left")
            .withColumn("kept", ~F.col("m.base_failed") & ~F.coalesce(F.col("m.score") > F.col("cutoff"), F.lit(False)))
            .drop("of", "cutoff"))


def judge(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          stratum_col: str = "lang", **limits: float) -> DataFrame:
    """One row per document: its id, word and repetition counts, ``base_failed`` and ``kept``.

    A null text counts as one without words and fails the fixed rules, as does
    any text under 20 words or with over 30% of its words in repeated 8-word
    windows. A null stratum is a stratum of its own. Without enough labelled
    good documents a stratum gets no cutoffs and keeps what passes the fixed
    rules. Repeated rows are answered once each; other columns are ignored.
    """
    marked = (measured(docs.select(F.col(id_col).alias("id"), F.col(stratum_col).alias("stratum"),
                                   F.col(text_col).alias("text")), "text")
              .select("id", "stratum", "m").transform(checkpointed))
    return with_verdict(marked, certified_cutoffs(good_scores(marked, labels, id_col), **limits)).select(
        F.col("id").alias(id_col), "m.n_words", "m.word_chars", "m.n_symbols", "m.n_dup_lines",
        "m.n_repeat_words", "m.base_failed", "kept")


def without_rejected(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     stratum_col: str = "lang", **limits: float) -> DataFrame:
    """The rows of ``docs`` that ``judge`` keeps, all columns as they were.

    Null texts, null strata and repeated rows count as in ``judge``. Each text
    is measured once: rows that pass the fixed rules wait in the checkpoint
    folder, with their scores, for the cutoffs.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"),
                       F.col(stratum_col).alias("stratum"), F.col(text_col).alias("text"))
    marked = (measured(rows, "text").where(~F.col("m.base_failed"))
              .select("row", "id", "stratum", "m").transform(checkpointed))
    return with_verdict(marked, certified_cutoffs(good_scores(marked, labels, id_col), **limits)).where("kept").select("row.*")
