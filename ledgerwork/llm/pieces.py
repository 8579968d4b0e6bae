"""SentencePiece encoding that keeps the place in the original text of every piece, and decoding.

A text is first normalised by the model's compiled character map: at each
place the longest mapped prefix is replaced. Every normalised character
records the byte of the original text it came from, so the pieces found in the
normalised text project back to byte spans of the original, whatever the map
replaced, joined or dropped.

Pieces never reach across the start of a word, so each different word is
encoded once, many words at a time. A worker process keeps them; texts then
take a dictionary lookup per word and numpy gathers.
"""

from __future__ import annotations

import codecs
import hashlib
import heapq
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerwork.llm.batches import text_slices
from ledgerwork.llm.keytable import KeyTable

SPACE = "▁"
SLICE_BYTES = 1 << 20
# Words kept by a worker, and their tokens; with more it starts anew.
MOST_WORDS = 250_000
MOST_TOKENS = 3_000_000
# Words up to this length are merged many at a time.
SHORT = 40
NEVER = np.int64(1) << 40
GONE = -1
# A long text is encoded in portions of at least this many characters that end before a word.
PORTION = re.compile(rf".{{1000000,}}?(?<!{SPACE})(?={SPACE})|.+", re.DOTALL)


def character_map(blob: bytes) -> dict[str, str]:
    """The replacements of a compiled character map: a double-array trie, then the texts its values point to."""
    if not blob:
        return {}
    size = int.from_bytes(blob[:4], "little")
    units = np.frombuffer(blob, "<u4", size // 4, 4).astype(np.int64)
    texts = blob[4 + size:]
    children = units >> 10 << ((units & 512) >> 6)
    rules = {}
    prefixes, bases = [b""], children[:1]
    while prefixes:
        steps = bases[:, None] ^ np.arange(1, 256)
        real = (steps < len(units)) & (units[np.minimum(steps, len(units) - 1)] & 0x800000FF == np.arange(1, 256))
        parent, byte = np.nonzero(real)
        nodes = steps[parent, byte]
        prefixes = [prefixes[p] + bytes([b + 1]) for p, b in zip(parent, byte)]
        bases = nodes ^ children[nodes]
        for k in np.flatnonzero(units[nodes] >> 8 & 1):
            start = int(units[bases[k]] & 0x7FFFFFFF)
            rules[prefixes[k].decode()] = texts[start:texts.index(b"\0", start)].decode()
    return rules


class Normalizer:
    """A text as its model sees it, each character with the byte of the original that it came from."""

    def __init__(self, spec):
        self.rules = character_map(spec.precompiled_charsmap)
        self.longest = max(map(len, self.rules), default=0)
        self.trim, self.prefix = spec.remove_extra_whitespaces, spec.add_dummy_prefix
        alone = "".join(re.escape(s) for s in self.rules if len(s) == 1)
        later = "".join(map(re.escape, {c for s in self.rules for c in s[1:]}))
        starts = [f"[{alone}]"] * bool(alone) + [f".(?=[{later}])"] * bool(later)
        self.places = re.compile("|".join(starts), re.DOTALL) if starts else None

    def replaced(self, text: str, at: int) -> tuple[int, str]:
        """Length of the longest mapped prefix from ``at`` on, and its replacement; one character stays as it is."""
        for length in range(min(self.longest, len(text) - at), 0, -1):
            if (target := self.rules.get(text[at:at + length])) is not None:
                return length, target
        return 1, text[at:at + 1]

    def _mapped(self, text: str, begin: int) -> tuple[str, np.ndarray]:
        if not self.places:
            return text[begin:], np.arange(begin, len(text))
        parts, places, done = [], [], begin
        for match in self.places.finditer(text, begin):
            at = match.start()
            if at >= done:
                length, target = self.replaced(text, at)
                parts += text[done:at], target
                places += np.arange(done, at), np.full(len(target), at)
                done = at + length
        return "".join([*parts, text[done:]]), np.concatenate([*places, np.arange(done, len(text))])

    def __call__(self, text: str) -> tuple[str, np.ndarray]:
        """The normalised text and the source bytes of its characters; one more entry is where the source ends."""
        begin, end = 0, len(text)
        while self.trim and begin < end and (step := self.replaced(text, begin))[1] == " ":
            begin += step[0]
        if begin == end:
            return "", np.zeros(1, np.int64)
        normal, places = self._mapped(text, begin)
        if self.trim:
            blank = np.frombuffer(normal.encode("utf-32-le"), np.uint32) == 32
            full = np.flatnonzero(~blank)
            if len(full) and full[-1] + 1 < len(normal):
                end = places[full[-1] + 1]
            keep = ~blank | ~np.concatenate([[True], blank[:-1]])
            keep[full[-1] + 1 if len(full) else 0:] = False
            normal, places = "".join(np.array(list(normal), object)[keep]), places[keep]
        if self.prefix:
            normal, places = " " + normal, np.concatenate([[begin], places])
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        bytes_before = np.concatenate([[0], np.cumsum(1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF))])
        return normal.replace(" ", SPACE), bytes_before[np.append(places, end)]


class Model:
    """A SentencePiece BPE model with byte fallback."""

    def __init__(self, path: str):
        from sentencepiece import sentencepiece_model_pb2 as model_pb2

        proto = model_pb2.ModelProto()
        with open(path, "rb") as f:
            proto.ParseFromString(f.read())
        kinds, train = model_pb2.ModelProto.SentencePiece, proto.trainer_spec
        if (train.model_type != model_pb2.TrainerSpec.BPE or not train.byte_fallback or train.treat_whitespace_as_suffix
                or not proto.normalizer_spec.escape_whitespaces
                or any(p.type in (kinds.USER_DEFINED, kinds.UNUSED) for p in proto.pieces)
                or any(re.search(f"[^{SPACE}]{SPACE}", p.piece) for p in proto.pieces)):
            raise ValueError(f"{path}: only BPE models with byte fallback are read, whose pieces keep to "
                             "one word and are neither user-defined nor unused")
        self.normalize = Normalizer(proto.normalizer_spec)
        self.number = {p.piece: k for k, p in enumerate(proto.pieces) if p.type == kinds.NORMAL}
        self.score = {p.piece: p.score for p in proto.pieces if p.type == kinds.NORMAL}
        best_first = np.unique([-s for s in self.score.values()])
        pairs = {(self.number[p[:k]], self.number[p[k:]]): p for p in self.number for k in range(1, len(p))
                 if p[:k] in self.number and p[k:] in self.number}
        self.pairs = KeyTable(np.array([a << 32 | b for a, b in pairs], np.uint64))
        self.pair_id = np.array([self.number[p] for p in pairs.values()], np.int32)
        self.pair_rank = np.searchsorted(best_first, [-self.score[p] for p in pairs.values()])
        self.char_id = np.full(0x110000, -1, np.int32)
        for piece, k in self.number.items():
            if len(piece) == 1:
                self.char_id[ord(piece)] = k
        self.words_of = re.compile(self._word_pattern()).findall
        self.byte = {int(p.piece[1:-1], 16): k for k, p in enumerate(proto.pieces) if p.type == kinds.BYTE}
        self.begin, self.end = (next(k for k, p in enumerate(proto.pieces) if p.piece == name)
                                for name in (train.bos_piece, train.eos_piece))
        self.texts = [b"" if p.type == kinds.CONTROL else train.unk_surface.encode() if p.type == kinds.UNKNOWN
                      else bytes([int(p.piece[1:-1], 16)]) if p.type == kinds.BYTE
                      else p.piece.replace(SPACE, " ").encode() for p in proto.pieces]
        self.silent = np.array([p.type == kinds.CONTROL for p in proto.pieces])
        norm = proto.normalizer_spec
        self.spaced = np.array([(norm.add_dummy_prefix or norm.remove_extra_whitespaces) and p.type == kinds.NORMAL
                                and p.piece.startswith(SPACE) for p in proto.pieces])
        self.forget()

    def _word_pattern(self) -> str:
        """Words between which no piece reaches: blanks with letters or signs after them, and characters that join none."""
        near: dict[str, set[str]] = {}
        for piece in self.number:
            for a, b in zip(piece, piece[1:]):
                near.setdefault(a, set()).add(b)
                near.setdefault(b, set()).add(a)
        usual = [chr(k) for k in range(128)]

        def linked(chars: set[str]) -> set[str]:
            found, new = set(), chars
            while new:
                found |= new
                new = {b for a in new for b in near.get(a, ())} - found - {SPACE}
            return found

        single = {c for c in usual if c not in near}
        signs = linked(set(usual) - single - linked({c for c in usual if c.isalpha()}))
        signs, single = ("".join(map(re.escape, sorted(chars))) for chars in (signs, single))
        return (f"{SPACE}*[^{SPACE}{signs}{single}]+|" + f"{SPACE}*[{signs}]+|" * bool(signs)
                + f"[{single}]|" * bool(single) + f"{SPACE}+")

    def forget(self) -> None:
        """Drop all encoded words."""
        self.words: dict[str, int] = {}
        self.first, self.size = np.zeros((2, 0), np.int64)
        self.ids, self.widths = np.zeros((2, 0), np.int32)

    def _pair(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.pairs.find(left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint64))

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Place of the joined pieces among all by score, the best first; ``NEVER`` where they do not join."""
        found = self._pair(left.ravel(), right.ravel())
        return np.where(found >= 0, self.pair_rank[found], NEVER).reshape(left.shape)

    def merged_together(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pieces of words of one length, given by their characters' ids in rows, and the characters each joins.

        Each round joins the best-scored neighbouring pair of every word, the
        leftmost of equals. Rows end with as many ``GONE`` as pairs were joined.
        """
        widths = np.ones_like(ids)
        rank = np.full(ids.shape, NEVER)
        rank[:, :-1] = self._rank(ids[:, :-1], ids[:, 1:])
        column = np.arange(ids.shape[1])
        todo = np.arange(len(ids))
        while len(todo):
            best = rank[todo].argmin(axis=1)
            more = rank[todo, best] < NEVER
            todo, best = todo[more], best[more]
            ids[todo, best] = self.pair_id[self._pair(ids[todo, best], ids[todo, best + 1])]
            widths[todo, best] += widths[todo, best + 1]
            moved = np.minimum(column + (column > best[:, None]), column[-1])
            for values, gone in ((ids, GONE), (widths, 0), (rank, NEVER)):
                values[todo] = np.take_along_axis(values[todo], moved, 1)
                values[todo, -1] = gone
            rank[todo, best] = self._rank(ids[todo, best], ids[todo, np.minimum(best + 1, column[-1])])
            inner = best > 0
            left, at = todo[inner], best[inner]
            rank[left, at - 1] = self._rank(ids[left, at - 1], ids[left, at])
        return ids, widths

    def merged_alone(self, word: str) -> list[str]:
        """The pieces of one word of any length and characters, with its pairs in a heap."""
        parts: list[str | None] = list(word)
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        heap: list[tuple[float, int, str]] = []

        def offer(left: int) -> None:
            if left >= 0 and after[left] < len(parts):
                both = parts[left] + parts[after[left]]
                if both in self.score:
                    heapq.heappush(heap, (-self.score[both], left, both))

        for k in range(len(parts) - 1):
            offer(k)
        while heap:
            _, left, both = heapq.heappop(heap)
            right = after[left]
            if parts[left] is None or right == len(parts) or parts[left] + parts[right] != both:
                continue
            parts[left], parts[right] = both, None
            after[left] = after[right]
            if after[left] < len(parts):
                before[after[left]] = left
            offer(before[left])
            offer(left)
        return [p for p in parts if p is not None]

    def _learn(self, words: list[str]) -> None:
        """Keep the ids of new words, each with the number of characters it stands for."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        chars = self.char_id[np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)]
        starts = np.cumsum(sizes) - sizes
        alone = (sizes > SHORT) | (np.minimum.reduceat(chars, starts) < 0)
        order, counts, ids, widths = [], [], [self.ids], [self.widths]
        for size in np.unique(sizes[~alone]):
            which = np.flatnonzero(~alone & (sizes == size))
            own, wide = self.merged_together(chars[starts[which][:, None] + np.arange(size)])
            order.append(which)
            counts.append((own != GONE).sum(axis=1))
            ids.append(own[own != GONE])
            widths.append(wide[own != GONE])
        for k in np.flatnonzero(alone):
            own, wide = [], []
            for part in self.merged_alone(words[k]):
                if part in self.number:
                    own.append(self.number[part])
                    wide.append(len(part))
                else:  # an unknown character: the last of its bytes stands for it
                    data = part.encode()
                    own += [self.byte[b] for b in data]
                    wide += [0] * (len(data) - 1) + [1]
            order.append([k])
            counts.append([len(own)])
            ids.append(np.array(own, np.int32))
            widths.append(np.array(wide, np.int32))
        self.words |= zip((words[k] for k in np.concatenate(order)), range(len(self.words), len(self.words) + len(words)))
        size = np.concatenate(counts)
        self.first = np.concatenate([self.first, len(self.ids) + np.cumsum(size) - size])
        self.size = np.concatenate([self.size, size])
        self.ids, self.widths = np.concatenate(ids), np.concatenate(widths)

    def _tokens(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids and widths of all words, and the number of ids up to the end of each word."""
        if len(self.words) > MOST_WORDS or len(self.ids) > MOST_TOKENS:
            self.forget()
        if new := list(set(words).difference(self.words)):
            self._learn(new)
        at = np.fromiter(map(self.words.__getitem__, words), np.int64, len(words))
        size = self.size[at]
        upto = np.cumsum(size)
        flat = np.repeat(self.first[at] - upto + size, size) + np.arange(size.sum())
        return self.ids[flat], self.widths[flat], upto

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all texts with begin and end ids, first and last source byte of each, and ids per text.

        The last source byte is exclusive. Begin and end ids take no bytes.
        """
        parts, counts = [], np.zeros(len(texts), np.int64)
        waiting: list[tuple[int, list[str]]] = []
        sources, base = [], 0

        def flush() -> None:
            words = [w for _, own in waiting for w in own]
            ids, widths, upto = self._tokens(words)
            ends = np.concatenate([[0], upto])[np.cumsum([len(own) for _, own in waiting])]
            np.add.at(counts, [k for k, _ in waiting], np.diff(ends, prepend=0))
            parts.append((ids, widths))
            waiting.clear()

        size = 0
        for k, text in enumerate(texts):
            normal, source = self.normalize(text)
            sources.append(source)
            for portion in PORTION.findall(normal):
                waiting.append((k, self.words_of(portion)))
                size += len(portion)
                if size > SLICE_BYTES:
                    flush()
                    size = 0
        if waiting:
            flush()
        ids, widths = (np.concatenate([p[i] for p in parts] or [np.zeros(0, np.int32)]) for i in (0, 1))
        # Each text's source has one entry more than it has characters.
        text_of = np.repeat(np.arange(len(texts)), counts)
        upto = np.cumsum(widths, dtype=np.int64) + text_of
        source = np.concatenate(sources or [np.zeros(0, np.int64)])
        first, last = source[upto - widths], source[upto]
        stops = np.cumsum(counts)
        edges = np.stack([stops - counts, stops], axis=1).ravel()
        whole = np.fromiter((s[-1] for s in sources), np.int64, len(sources))
        outer = np.stack([np.zeros_like(whole), whole], axis=1).ravel()
        return (np.insert(ids, edges, np.tile([self.begin, self.end], len(texts))),
                np.insert(first, edges, outer), np.insert(last, edges, outer), counts + 2)

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids, without the blank that encoding puts before it."""
        text = b"".join(map(self.texts.__getitem__, ids.tolist()))
        spoken = ids[~self.silent[ids]][:1]
        return (text[1:] if len(spoken) and self.spaced[spoken[0]] else text).decode("utf-8", "each-byte")


def _each_byte(error: UnicodeError) -> tuple[str, int]:
    return "�", error.start + 1


codecs.register_error("each-byte", _each_byte)


@lru_cache(maxsize=2)
def loaded(path: str) -> Model:
    """The worker process's model; it keeps the words that texts have shown."""
    return Model(path)


def _rows_of(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def _encoded(batches: Iterable[pa.RecordBatch], model_path: str) -> Iterator[pa.RecordBatch]:
    """Batches of (id, ids, first_byte, last_byte) from those of (id, text)."""
    for part, texts in text_slices(batches, "text", SLICE_BYTES):
        *values, counts = loaded(model_path).encode(texts)
        stops = pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32())
        yield pa.RecordBatch.from_arrays(
            [part.column("id"), *(pa.ListArray.from_arrays(stops, pa.array(v, pa.int32())) for v in values)],
            names=["id", "ids", "first_byte", "last_byte"])


def encode(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, and arrays ``ids``, ``first_byte`` and ``last_byte``.

    Ids are those of the model's own encoding with begin and end ids. A piece
    stands for the bytes of the UTF-8 text from ``first_byte`` up to, but not
    including, ``last_byte``; of a character given in several byte pieces, the
    last stands for it. ``model_path`` must be readable on every executor. A
    null text counts as an empty one and has the two outer ids only; repeated
    rows are encoded once each; other columns of ``docs`` are ignored.
    """
    rows = _rows_of(docs, id_col, text_col)
    numbers = T.ArrayType(T.IntegerType(), False)
    schema = T.StructType([T.StructField("id", rows.schema["id"].dataType), T.StructField("ids", numbers),
                           T.StructField("first_byte", numbers), T.StructField("last_byte", numbers)])
    return rows.mapInArrow(lambda batches: _encoded(batches, model_path), schema).withColumnRenamed("id", id_col)


def _lists(column: pa.ListArray) -> Iterator[np.ndarray]:
    """The numbers of each list; a null list has none."""
    flat, stops = column.values.to_numpy(zero_copy_only=False), column.offsets.to_numpy()
    return (flat[a:b] for a, b in zip(stops, stops[1:]))


def decoded(ids: Column, model_path: str) -> Column:
    """Text of a column with arrays of token ids; null gives an empty text."""
    @F.arrow_udf(T.StringType())
    def texts(column: pa.Array) -> pa.Array:
        return pa.array([loaded(model_path).decode(own) for own in _lists(column)], pa.string())

    return texts(ids)


def digests(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """What ``encode`` and ``decoded`` give, in short: to tell whether two corpora or models encode alike.

    One row per document: its id, ``n_tokens``, and lower-case hex SHA-256
    digests of the ids, of the pieces' last bytes (both as little-endian
    32-bit integers) and of the decoded text. Encoding, decoding and digests
    share one pass, so the long arrays never leave the worker process. Nulls
    and repeated rows count as in ``encode``.
    """
    rows = _rows_of(docs, id_col, text_col)
    names = ["ids_sha256", "places_sha256", "decoded_sha256"]
    schema = T.StructType([T.StructField("id", rows.schema["id"].dataType), T.StructField("n_tokens", T.LongType()),
                           *(T.StructField(name, T.StringType()) for name in names)])

    def short(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _encoded(batches, model_path):
            ids, places = list(_lists(part.column("ids"))), _lists(part.column("last_byte"))
            payloads = ((own.astype("<u4").tobytes() for own in ids), (own.astype("<u4").tobytes() for own in places),
                        (loaded(model_path).decode(own).encode() for own in ids))
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(map(len, ids), pa.int64()),
                 *(pa.array([hashlib.sha256(data).hexdigest() for data in own]) for own in payloads)],
                names=schema.names)

    return rows.mapInArrow(short, schema).withColumnRenamed("id", id_col)
