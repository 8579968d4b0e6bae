"""Personal data in texts: fixed patterns plus a linear-chain conditional random field.

The patterns find e-mail and IP addresses, card and phone numbers in their
usual forms. The field labels tokens by the shapes around them and adds spans
that the patterns miss, such as phone numbers without a plus sign, cards with
dots, or addresses with blanks around the @. It is trained from a small
labelled table and decoded by Viterbi in numpy.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerwork.llm.batches import text_slices
from ledgerwork.llm.forms import written_examples

KINDS = ("email", "ip", "card", "phone")
# At most this many labelled windows train the field.
TRAINING_ROWS = 800
SLICE_BYTES = 2 << 20

DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A number is only tried from its first digit, which keeps long runs of digits linear.
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NOT_DIGIT = re.compile(r"[^0-9]+")
CUE = re.compile("[0-9@]")


def luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def plausible(kind: str, text: str) -> bool:
    """Whether a span can be of its kind at all, whatever its form: its digits, or an @ inside."""
    digits = NOT_DIGIT.sub("", text)
    if kind == "email":
        return "@" in text[1:-1]
    if kind == "ip":
        parts = re.findall("[0-9]+", text)
        return len(parts) == 4 and all(len(p) <= 3 and int(p) <= 255 for p in parts)
    return 13 <= len(digits) <= 19 and luhn(digits) if kind == "card" else 9 <= len(digits) <= 15


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of each pattern match, leftmost first within a kind; kinds in their order."""
    spans, done = [], 0
    for m in DOMAIN.finditer(text) if "@" in text else ():
        begin = m.start()
        while begin > done and text[begin - 1] in LOCAL:
            begin -= 1
        if begin < m.start():
            spans.append(("email", begin, m.end()))
            done = m.end()
    spans += [("ip", *m.span()) for m in IP.finditer(text)
              if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m.group().split("."))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 13:
            digits = NOT_DIGIT.sub("", m.group())
            if 13 <= len(digits) <= 19 and luhn(digits):
                spans.append(("card", *m.span()))
    for m in PHONE.finditer(text) if "+" in text else ():
        if 9 <= len(NOT_DIGIT.sub("", m.group())) <= 15:
            spans.append(("phone", *m.span()))
    return spans


# Character classes: blank, letter, digit, other, then one each for marks that occur in such data.
BLANK, LETTER, DIGIT, OTHER = range(4)
MARKS = "@.+-()_%/:,"


def _classes() -> np.ndarray:
    kinds = np.full(0x110000, LETTER, np.uint8)
    for code in range(0x250):
        char = chr(code)
        kinds[code] = (BLANK if char.isspace() else DIGIT if char in "0123456789" else LETTER if char.isalpha()
                       else OTHER + 1 + MARKS.index(char) if char in MARKS else OTHER)
    return kinds


CLASSES = _classes()
NUMBER_SHAPES = 8
SHAPES = 2 * (OTHER + 1 + len(MARKS) + 4 + NUMBER_SHAPES) + 1
EDGE = SHAPES - 1
REACH = 2
# Tokens before or after an @ that may still belong to its address.
ADDRESS = 7
LABELS = 1 + 2 * len(KINDS)


class Tokens:
    """Runs of letters or digits and single marks of some texts, with their shapes.

    A shape tells the class, a coarse length, for numbers also whether they
    fit a byte or pass the card check, and whether a blank stands before.
    """

    def __init__(self, texts: list[str]):
        raw = "\n".join(texts)
        codes = np.frombuffer(raw.encode("utf-32-le", "surrogatepass"), np.uint32)
        kinds = CLASSES[codes]
        new = np.ones(len(kinds), bool)
        new[1:] = (kinds[1:] != kinds[:-1]) | (kinds[1:] >= OTHER)
        starts = np.flatnonzero(new)
        ends = np.append(starts[1:], len(kinds)) if len(starts) else starts
        kind = kinds[starts]
        blank = np.zeros(len(starts), bool)
        blank[1:] = kind[:-1] == BLANK
        keep = kind != BLANK
        self.starts, self.ends, kind, blank = starts[keep], ends[keep], kind[keep], blank[keep]
        self.cue = (kind == DIGIT) | (kind == OTHER + 1)
        self.at = kind == OTHER + 1
        size = self.ends - self.starts
        base = OTHER + 1 + len(MARKS)
        shape = np.where(kind == LETTER, base + np.searchsorted([2, 4, 9], size, "right"), kind).astype(np.int16)
        number = np.flatnonzero(kind == DIGIT)
        form = np.searchsorted([4, 5, 9, 13, 20], size[number], "right") + 1
        for k in np.flatnonzero((form == 1) | (form == 5)):
            digits = raw[self.starts[number[k]]:self.ends[number[k]]]
            if form[k] == 1:
                form[k] = int(digits) <= 255
            elif luhn(digits):
                form[k] = 7
        shape[number] = base + 4 + form
        self.shape = 2 * shape + blank
        lengths = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
        self.offsets = np.cumsum(lengths) - lengths
        self.text = np.searchsorted(self.offsets, self.starts, "right") - 1

    def around(self, places: np.ndarray) -> np.ndarray:
        """Shapes from ``REACH`` tokens before to ``REACH`` after each place, within its text."""
        near = np.full((len(places), 2 * REACH + 1), EDGE, np.int64)
        for k in range(-REACH, REACH + 1):
            at = np.clip(places + k, 0, len(self.shape) - 1)
            same = (at == places + k) & (self.text[at] == self.text[places])
            near[same, k + REACH] = self.shape[at[same]]
        return near

    def near_cue(self) -> np.ndarray:
        """Whether a digit or an @ is within reach of each token, or an @ not far from it, in its text."""
        near = np.zeros(len(self.cue), bool)
        for k in range(-ADDRESS, ADDRESS + 1):
            cue = np.flatnonzero(self.cue if abs(k) <= REACH else self.at)
            at = cue + k
            inside = (at >= 0) & (at < len(near))
            at = at[inside]
            near[at[self.text[at] == self.text[cue[inside]]]] = True
        return near


class ShapeField:
    """A linear-chain conditional random field: label weights of nearby shapes, and of label pairs."""

    def __init__(self):
        self.near = np.zeros((2 * REACH + 1, SHAPES, LABELS))
        self.pair = np.zeros((LABELS, LABELS))

    def scores(self, near: np.ndarray) -> np.ndarray:
        return sum(self.near[k, near[:, k]] for k in range(near.shape[1]))

    def fit(self, texts: list[str], spans: list[list[tuple[str, int, int]]], rounds: int = 80,
            rate: float = 0.3, decay: float = 1e-3) -> ShapeField:
        """Maximum likelihood by gradient steps with per-weight step sizes (Adam)."""
        tokens = Tokens(texts)
        if not len(tokens.shape):
            return self
        near = tokens.around(np.arange(len(tokens.shape)))
        gold = np.where(tokens.near_cue(), self._labels(tokens, spans), 0)
        closed = np.flatnonzero(~tokens.near_cue())
        first = np.searchsorted(tokens.text, np.arange(len(texts)))
        size = np.searchsorted(tokens.text, np.arange(len(texts)), "right") - first
        place = first[:, None] + np.arange(size.max())
        live = np.arange(size.max()) < size[:, None]
        place = np.where(live, place, 0)
        moments = [np.zeros((2, *w.shape)) for w in (self.near, self.pair)]
        for t in range(1, rounds + 1):
            scores = self.scores(near)
            scores[closed, 1:] = scores[closed, :1] - 50
            one, two = self._expected(scores[place], live)
            slope = np.zeros_like(self.near)
            excess = np.zeros((len(near), LABELS))
            excess[place[live]] = one[live]
            excess[np.arange(len(near)), gold] -= 1
            excess[closed] = 0
            for k in range(near.shape[1]):
                np.add.at(slope[k], near[:, k], excess)
            both = live[:, 1:]
            np.add.at(two, (gold[place[:, :-1][both]], gold[place[:, 1:][both]]), -1)
            for weights, grad, moment in zip((self.near, self.pair), (slope, two), moments):
                grad = grad / len(texts) + decay * weights
                moment[0] += 0.1 * (grad - moment[0])
                moment[1] += 0.01 * (grad ** 2 - moment[1])
                weights -= rate * (moment[0] / (1 - 0.9 ** t)) / (np.sqrt(moment[1] / (1 - 0.99 ** t)) + 1e-8)
        return self

    @staticmethod
    def _labels(tokens: Tokens, spans: list[list[tuple[str, int, int]]]) -> np.ndarray:
        gold = np.zeros(len(tokens.shape), np.int64)
        for k, found in enumerate(spans):
            for kind, start, end in found:
                a = np.searchsorted(tokens.starts, tokens.offsets[k] + start)
                b = np.searchsorted(tokens.starts, tokens.offsets[k] + end)
                gold[a:b] = 2 + 2 * KINDS.index(kind)
                gold[a:a + 1] -= 1
        return gold

    def _expected(self, scores: np.ndarray, live: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Label and label-pair expectations by the forward-backward recursions."""
        n, length, _ = scores.shape
        jump = np.exp(self.pair)
        emit = np.exp(scores - scores.max(axis=2, keepdims=True))
        ahead, behind = np.empty_like(emit), np.ones_like(emit)
        for t in range(length):
            step = emit[:, t] * (ahead[:, t - 1] @ jump if t else 1)
            ahead[:, t] = step / step.sum(axis=1, keepdims=True)
        for t in range(length - 2, -1, -1):
            step = (emit[:, t + 1] * behind[:, t + 1]) @ jump.T
            behind[:, t] = np.where(live[:, t + 1, None], step / step.sum(axis=1, keepdims=True), 1)
        one = ahead * behind
        one /= one.sum(axis=2, keepdims=True)
        two = np.zeros((LABELS, LABELS))
        for t in range(1, length):
            on = live[:, t]
            joint = ahead[on, t - 1][:, :, None] * jump * (emit[on, t] * behind[on, t])[:, None, :]
            two += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        return one, two

    def spans(self, texts: list[str]) -> list[list[tuple[str, int, int]]]:
        """Best-labelled (kind, start, end) spans of each text.

        Only tokens near a digit or an @ can be labelled, so the others split
        the texts into short pieces, each of which Viterbi decodes exactly.
        """
        out: list[list[tuple[str, int, int]]] = [[] for _ in texts]
        having = [k for k, t in enumerate(texts) if CUE.search(t)]
        if not having:
            return out
        tokens = Tokens([texts[k] for k in having])
        open_ = np.flatnonzero(tokens.near_cue())
        scores = self.scores(tokens.around(open_))
        begins = np.flatnonzero((np.diff(open_, prepend=-2) != 1) | (np.diff(tokens.text[open_], prepend=-1) != 0))
        sizes = np.diff(begins, append=len(open_))
        labels = np.empty(len(open_), np.int64)
        for size in np.unique(sizes):
            place = begins[sizes == size][:, None] + np.arange(size)
            labels[place] = self._best(scores[place], open_[place], tokens)
        inside = 0
        for k in np.flatnonzero(labels):
            token, kind = open_[k], (labels[k] - 1) // 2
            start, end = (int(x[token] - tokens.offsets[tokens.text[token]]) for x in (tokens.starts, tokens.ends))
            text = having[tokens.text[token]]
            if labels[k] % 2 == 0 and inside == token and out[text] and out[text][-1][0] == KINDS[kind]:
                out[text][-1] = (KINDS[kind], out[text][-1][1], end)
            else:
                out[text].append((KINDS[kind], start, end))
            inside = token + 1
        return [[s for s in found if plausible(s[0], t[s[1]:s[2]])] if found else found
                for t, found in zip(texts, out)]

    def _best(self, scores: np.ndarray, place: np.ndarray, tokens: Tokens) -> np.ndarray:
        """Viterbi paths of equally long pieces; a neighbour within the same text is labelled "none"."""
        n, length, _ = scores.shape
        before, after = place[:, 0] - 1, place[:, -1] + 1
        has = (before >= 0) & (tokens.text[np.maximum(before, 0)] == tokens.text[place[:, 0]])
        total = scores[:, 0] + np.where(has[:, None], self.pair[0], 0)
        back = np.empty((length, n, LABELS), np.int8)
        for t in range(1, length):
            ways = total[:, :, None] + self.pair
            back[t] = ways.argmax(axis=1)
            total = ways.max(axis=1) + scores[:, t]
        last = np.minimum(after, len(tokens.text) - 1)
        has = (after == last) & (tokens.text[last] == tokens.text[place[:, -1]])
        total = total + np.where(has[:, None], self.pair[:, 0], 0)
        path = np.empty((n, length), np.int64)
        path[:, -1] = total.argmax(axis=1)
        for t in range(length - 1, 0, -1):
            path[:, t - 1] = back[t, np.arange(n), path[:, t]]
        return path


SPAN_TYPE = "array<struct<kind:string,start:int,end:int>>"


def labelled_windows(docs: DataFrame, text_col: str = "text", rows: int = TRAINING_ROWS) -> DataFrame:
    """A small labelled table (text, spans) cut from texts around digits and @ signs.

    The spans are those of the patterns. Which documents are cut is decided by a
    hash of their text, at a rate that gives about ``rows`` windows; there are never more.
    """
    rate = rows / max(1, docs.count())
    picked = (docs.select(F.col(text_col).alias("text"))
              .where((F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < rate * 8_000_000) & F.col("text").rlike("[0-9@]")))

    def cut(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = []
            for text in frame["text"]:
                places = [m.start() for m in re.finditer(r"(?<![^\s])\S{0,40}[0-9@]", text)][:200]
                for at in places[::max(1, len(places) // 3)]:
                    begin = text.rfind(" ", 0, max(0, at - 40)) + 1
                    window = text[begin:at + 80].rpartition(" ")[0] or text[begin:at + 80]
                    found.append((window, pattern_spans(window)))
            if found:
                yield pd.DataFrame(found, columns=["text", "spans"])

    # The smallest hashes, not the first rows: the same table however the texts are dealt out.
    return (picked.mapInPandas(cut, f"text string, spans {SPAN_TYPE}")
            .orderBy(F.xxhash64("text"), "text").limit(rows))


def train(labelled: DataFrame) -> ShapeField:
    """The field fitted to a small table of ``text`` and its ``spans`` (kind, start, end), and to written examples.

    The table shows the usual forms and what else stands in the texts; the examples show forms that the patterns miss.
    """
    rows = [(r["text"], [tuple(s) for s in r["spans"] or []]) for r in labelled.collect() if r["text"]]
    rows = sorted(rows) + written_examples()
    return ShapeField().fit([t for t, _ in rows], [s for _, s in rows])


def _listed(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{k}:{a}:{b}" for k, a, b in spans)


def _all_spans(texts: list[str], field: ShapeField) -> Iterator[tuple[list, list]]:
    """Pattern spans of each text, and those with the field's spans that overlap none of them."""
    for text, more in zip(texts, field.spans(texts)):
        base = pattern_spans(text)
        added = [s for s in more if not any(s[1] < b and a < s[2] for _, a, b in base)]
        yield base, sorted(base + added, key=lambda s: (KINDS.index(s[0]), s[1]))


def find_personal(docs: DataFrame, field: ShapeField, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: counts by kind, and all spans found.

    ``spans`` lists kind:start:end by kind, then start, in characters with the
    end exclusive; the counts ``n_<kind>`` cover all spans. The counts ``base_<kind>`` are those of
    the pattern spans alone, and ``base_sha256`` is the SHA-256 of their list. A null text counts as
    empty: no spans. Repeated rows are answered once each; no other column of ``docs`` is read.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    counts = [f"{of}_{k}" for of in ("n", "base") for k in KINDS]
    schema = T.StructType([T.StructField("id", rows.schema["id"].dataType), *(T.StructField(c, T.LongType()) for c in counts),
                           T.StructField("base_sha256", T.StringType()), T.StructField("spans", T.StringType())])
    shared = rows.sparkSession.sparkContext.broadcast(field)

    def found(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches, "text", SLICE_BYTES):
            spans = list(_all_spans(texts, shared.value))
            numbers = [pa.array([sum(s[0] == k for s in one) for one in side], pa.int64())
                       for side in ([every for _, every in spans], [base for base, _ in spans]) for k in KINDS]
            digests = [hashlib.sha256(_listed(base).encode()).hexdigest() for base, _ in spans]
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), *numbers, pa.array(digests), pa.array([_listed(every) for _, every in spans])],
                names=["id", *counts, "base_sha256", "spans"])

    return rows.mapInArrow(found, schema).withColumnRenamed("id", id_col)


def redact(texts: DataFrame, field: ShapeField, text_col: str = "text") -> DataFrame:
    """``texts`` with every span found in ``text_col`` replaced by its kind in angle brackets.

    Null texts stay null, and repeated rows are treated alike. Long texts are searched a few at a time.
    """
    shared = texts.sparkSession.sparkContext.broadcast(field)

    @F.pandas_udf("string")
    def masked(column: pd.Series) -> pd.Series:
        out = column.copy()
        there = column.notna()
        for _, part in column[there].groupby(column[there].str.len().cumsum() // SLICE_BYTES):
            for place, text, (_, spans) in zip(part.index, part, _all_spans(list(part), shared.value)):
                done, pieces = 0, []
                for kind, start, end in sorted(spans, key=lambda s: s[1]):
                    if end > done:
                        pieces += [text[done:start], f"<{kind}>"]
                        done = end
                out[place] = "".join([*pieces, text[done:]]) if pieces else text
        return out

    return texts.withColumn(text_col, masked(text_col))
