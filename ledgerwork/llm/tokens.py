"""Token counts of whole texts by a tokenizer compiled to a finite-state transducer.

A SentencePiece BPE model is turned into a deterministic transducer whose
transitions carry the change in the number of tokens. It rests on a property
of BPE: a token sequence is the encoding of its text exactly when every
neighbouring pair of tokens is the encoding of the pair's text. So the last
token of each prefix follows from the last tokens of shorter prefixes, and a
state needs to hold only the partial tokens still open at that point.

States and transitions are compiled when a text first needs them and kept for
the life of the worker process. Texts are cut into chunks; different ones run
side by side as numpy lanes. Each chunk has a map from the entry states tried so
far to exit state and token count, which equal chunks share. All first run from
the start state. Then the maps are composed along each text: where a chunk's
entry state is not in its map yet, the scan goes on from its last exit, and the
missing entries of all chunks run together, only until they meet the earlier
run in the same state. Long runs of equal text thus take few steps.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerwork.llm.batches import text_slices

SPACE = "▁"
NO_TOKEN = -1
CHUNK = 512
SLICE_BYTES = 4 << 20
# Beyond this many states (a few hundred MB) a worker compiles anew.
MAX_STATES = 500_000


class Vocabulary:
    """Pieces of a SentencePiece BPE model as a trie, with the pairs that stay unmerged."""

    def __init__(self, model_path: str):
        from sentencepiece import sentencepiece_model_pb2 as model_pb2

        model = model_pb2.ModelProto()
        with open(model_path, "rb") as f:
            model.ParseFromString(f.read())
        kinds = model_pb2.ModelProto.SentencePiece
        norm = model.normalizer_spec
        if (model.trainer_spec.model_type != model_pb2.TrainerSpec.BPE or not model.trainer_spec.byte_fallback
                or norm.precompiled_charsmap or norm.remove_extra_whitespaces
                or not norm.add_dummy_prefix or not norm.escape_whitespaces
                or any(p.type == kinds.USER_DEFINED for p in model.pieces)):
            raise ValueError(f"{model_path}: only BPE models with byte fallback, identity "
                             "normalisation and no user-defined symbols can be compiled")
        self.score = {p.piece: p.score for p in model.pieces if p.type == kinds.NORMAL}
        grown = {p: self.grown(p) for p in self.score}
        self.pieces = [p for p, (parts, _, _) in grown.items() if parts == [p]]
        self.left_edge = [grown[p][1] for p in self.pieces]
        self.right_edge = [grown[p][2] for p in self.pieces]
        self.child: dict[tuple[int, str], int] = {}
        self.token = [NO_TOKEN]
        self.inner = [False]
        self.joined: set[str] = set()
        for k, piece in enumerate(self.pieces):
            node = 0
            for ch in piece:
                step = self.child.get((node, ch))
                if step is None:
                    step = self.child[node, ch] = len(self.token)
                    self.token.append(NO_TOKEN)
                    self.inner.append(False)
                    self.inner[node] = True
                node = step
            self.token[node] = k
            self.joined.update(a + b for a, b in zip(piece, piece[1:]))
        self.unmerged: dict[tuple[int, int], bool] = {}

    def grown(self, text: str) -> tuple[list[str], tuple, tuple]:
        """``text`` after joining its best-scored neighbouring pairs, leftmost first.

        With it, the successive pieces at its left and at its right edge, each
        with the score of the join that ended it.
        """
        parts = list(text)
        left, right = [], []
        while len(parts) > 1:
            scores = [self.score.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            best = max(scores)
            if best == -np.inf:
                break
            k = scores.index(best)
            if k == 0:
                left.append((parts[0], best))
            if k == len(parts) - 2:
                right.append((parts[-1], best))
            parts[k:k + 2] = [parts[k] + parts[k + 1]]
        return parts, (*left, (parts[0], -np.inf)), (*right, (parts[-1], -np.inf))

    def stays(self, left: int, right: int) -> bool:
        """Whether the two tokens stay as they are when they stand side by side.

        They do unless, at some point, the pieces at their common edge join
        before either is taken up by a piece of its own token.
        """
        if left == NO_TOKEN:
            return True
        known = self.unmerged.get((left, right))
        if known is None:
            before, after = self.right_edge[left], self.left_edge[right]
            i = j = 0
            known = True
            while known:
                (a, a_ends), (b, b_ends) = before[i], after[j]
                join = self.score.get(a + b, -np.inf)
                if join > a_ends and join >= b_ends and join > -np.inf:
                    known = False
                elif a_ends == b_ends == -np.inf:
                    break
                elif a_ends >= b_ends:
                    i += 1
                else:
                    j += 1
            self.unmerged[left, right] = known
        return known


class Transducer:
    """The compiled part of the tokenizer: states, and transitions in a numpy hash table.

    A state is a tuple of open partial tokens (trie node, token before it,
    tokens emitted since it began), the last of which begins right here.
    """

    START = 0

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.forget()

    def forget(self) -> None:
        """Drop all compiled states."""
        self.vocabulary.unmerged.clear()
        self.states = [((0, NO_TOKEN, 0),)]
        self.number = {self.states[0]: 0}
        self.keys = np.full(1 << 18, -1, np.int64)
        self.values = np.zeros(1 << 18, np.int64)
        self.size = 0

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        bits = np.uint64(64 - (len(self.keys).bit_length() - 1))
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> bits).astype(np.int64)

    def _compile(self, state: int, char: str) -> tuple[int, int]:
        v = self.vocabulary
        last, delta, open_parts = NO_TOKEN, 0, []
        for node, before, since in self.states[state]:
            step = v.child.get((node, char))
            if step is None:
                continue
            if node == 0 and before != NO_TOKEN and v.pieces[before][-1] + char not in v.joined:
                before = NO_TOKEN  # no piece spans this point, so the token before it is settled
            token = v.token[step]
            if token != NO_TOKEN and v.stays(before, token):
                last, delta = token, 1 - since
            if v.inner[step]:
                open_parts.append((step, before, since))
        if last == NO_TOKEN:
            delta, open_parts = len(char.encode("utf-8", "surrogatepass")), []
        new = (*((n, b, s + delta) for n, b, s in open_parts), (0, last, 0))
        number = self.number.get(new)
        if number is None:
            number = self.number[new] = len(self.states)
            self.states.append(new)
        return number, delta

    def _insert(self, keys: np.ndarray, values: np.ndarray) -> None:
        while 2 * (self.size + len(keys)) > len(self.keys):
            old_keys, old_values = self.keys[self.keys >= 0], self.values[self.keys >= 0]
            self.keys = np.full(4 * len(self.keys), -1, np.int64)
            self.values, self.size = np.zeros(len(self.keys), np.int64), 0
            self._insert(old_keys, old_values)
        self.size += len(keys)
        slots = self._slots(keys)
        while len(keys):
            free = self.keys[slots] < 0
            self.keys[slots[free]] = keys[free]
            placed = self.keys[slots] == keys
            self.values[slots[placed]] = values[placed]
            keys, values = keys[~placed], values[~placed]
            slots = (slots[~placed] + 1) & (len(self.keys) - 1)

    def step(self, states: np.ndarray, chars: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Next states and changes in token count, for one character in each lane."""
        keys = (states.astype(np.int64) << 21) | chars
        slots = self._slots(keys)
        found = self.keys[slots]
        values = self.values[slots]
        odd = np.flatnonzero(found != keys)
        while len(odd):
            held = found[odd]
            if (missing := odd[held < 0]).size:
                new = np.unique(keys[missing])
                made = [self._compile(int(k) >> 21, chr(int(k) & 0x1FFFFF)) for k in new]
                self._insert(new, np.array([(s << 24) + d + (1 << 20) for s, d in made], np.int64))
                slots[odd] = self._slots(keys[odd])
            else:
                slots[odd] = (slots[odd] + 1) & (len(self.keys) - 1)
            found[odd], values[odd] = self.keys[slots[odd]], self.values[slots[odd]]
            odd = odd[found[odd] != keys[odd]]
        return values >> 24, (values & 0xFFFFFF) - (1 << 20)

    def count(self, texts: list[str]) -> np.ndarray:
        """Number of tokens of each text."""
        full = [(SPACE + t.replace(" ", SPACE)) if t else "" for t in texts]
        chars = np.frombuffer("".join(full).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        sizes = np.fromiter(map(len, full), np.int64, len(full))
        raw = chars.astype(np.uint32).tobytes()
        places: dict[bytes, int] = {}
        number: dict[bytes, int] = {}
        scans = []  # of each text its place and the numbers of its chunks
        for k, (end, size) in enumerate(zip(np.cumsum(sizes).tolist(), sizes.tolist())):
            own = []
            for at in range(end - size, end, CHUNK):
                part = raw[4 * at:4 * min(end, at + CHUNK)]
                places.setdefault(part, at)
                own.append(number.setdefault(part, len(number)))
            scans.append((k, own))
        starts = np.fromiter(places.values(), np.int64, len(places))
        lengths = np.fromiter((len(part) // 4 for part in places), np.int64, len(places))
        counts = np.zeros(len(full), np.int64)
        maps: list[dict[int, tuple[int, int]]] = [{} for _ in places]
        entry = np.full(len(starts), self.START, np.int64)
        exits, tokens = np.zeros_like(entry), np.zeros_like(entry)
        path = np.full((CHUNK, len(starts)), -1, np.int32)
        sums = np.zeros((CHUNK, len(starts)), np.int32)
        base = np.zeros_like(entry)
        todo = np.arange(len(starts))
        while len(todo):
            ran = todo
            todo = todo[np.argsort(-lengths[todo], kind="stable")]
            state, total = entry[todo], np.zeros(len(todo), np.int64)
            for k in range(CHUNK):
                live = np.searchsorted(-lengths[todo], -k, side="left")
                if not live:
                    break
                todo, state, total = todo[:live], state[:live], total[:live]
                state, delta = self.step(state, chars[starts[todo] + k])
                total = total + delta
                met = path[k, todo] == state
                shift = total - sums[k, todo] - base[todo]
                path[k, todo], sums[k, todo] = state, total
                ended = lengths[todo] == k + 1
                exits[todo[ended]], tokens[todo[ended]], base[todo[ended]] = state[ended], total[ended], 0
                if met.any():
                    # From here on the earlier run holds; only its base count moves.
                    same = todo[met & ~ended]
                    by = shift[met & ~ended]
                    tokens[same] += by
                    base[same] += by
                    sums[:k + 1, same] -= base[same]
                    todo, state, total = todo[~met], state[~met], total[~met]
            for k, begun, ended, n in zip(ran.tolist(), entry[ran].tolist(), exits[ran].tolist(), tokens[ran].tolist()):
                maps[k][begun] = ended, n
            missing: dict[int, int] = {}
            left = []
            for k, own in scans:
                state, total, known = self.START, 0, True
                for chunk in own:
                    if state not in maps[chunk]:
                        missing.setdefault(chunk, state)
                        known, state = False, int(exits[chunk])
                    else:
                        state, n = maps[chunk][state]
                        total += n
                if known:
                    counts[k] = total
                else:
                    left.append((k, own))
            scans = left
            todo = np.fromiter(missing, np.int64, len(missing))
            entry[todo] = np.fromiter(missing.values(), np.int64, len(missing))
        return counts


@lru_cache(maxsize=2)
def compiled(model_path: str) -> Transducer:
    """The worker process's transducer of a model; it grows with the texts seen."""
    return Transducer(Vocabulary(model_path))


def count_tokens(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text",
                 limit: int = 4096) -> DataFrame:
    """One row per document: its id, UTF-8 bytes, tokens, and whether tokens exceed ``limit``.

    Counts equal the model's own encoding without begin and end tokens.
    ``model_path`` must be readable on every executor. A null or empty text has
    0 bytes and 0 tokens; repeated rows are counted once each; other columns
    of ``docs`` are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    schema = T.StructType([T.StructField("id", rows.schema["id"].dataType),
                           T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType())])

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches, "text", SLICE_BYTES):
            transducer = compiled(model_path)
            if len(transducer.states) > MAX_STATES:
                transducer.forget()
            sizes = pa.array([len(t.encode()) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([part.column("id"), sizes, pa.array(transducer.count(texts))],
                                             names=["id", "n_bytes", "n_tokens"])

    return (rows.mapInArrow(counted, schema)
            .select(F.col("id").alias(id_col), "n_bytes", "n_tokens",
                    (F.col("n_tokens") > limit).alias("over_limit")))


def default_model(name: str = "piece_bpe_32k.model") -> str:
    """Path of a tokenizer model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
