"""Ranked search and clustering against brute force, and token pieces against the tokenizer's own library.

All texts and vectors are made up for the tests.
"""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_pb2

from ledgerwork.llm import centroids, pieces, search, tokens

DOCS = "doc_id long, text string, rank int, score string, item_id string"
ODD = [None, "", " \n", "a A a", "a A a", "É é É1 a-b", "zz " * 3000, "word" * 5000, "日本 語\U0001F600"]


def documents(spark, texts):
    """Documents with columns whose names clash with those of the results."""
    return spark.createDataFrame([(k, t, 1, "x", "y") for k, t in enumerate(texts)], DOCS)


def best_by_brute_force(texts, queries, k):
    def terms(text):
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)

    held = [Counter(terms(t)) for t in texts]
    sizes = [sum(h.values()) for h in held]
    n, every = sum(map(bool, sizes)), sum(sizes)
    df = Counter(t for h in held for t in h)
    rows = []
    for item, query in queries:
        scores = []
        for doc, own in enumerate(held):
            m = 75 + 25 * sizes[doc] * n // every
            scores.append((-sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1)))
                                * (10 ** 9 * own[t] // (1000 * own[t] + 12 * m)) for t in terms(query) if own[t]), doc))
        rows += [(item, r, doc, -s) for r, (s, doc) in enumerate(sorted(scores)[:k], 1) if s < 0]
    return rows


@pytest.mark.parametrize("part", [40, 2_000_000])
def test_search_equals_brute_force(spark, monkeypatch, part):
    monkeypatch.setattr(search, "PART_COUNTS", part)
    monkeypatch.setattr(search, "FIRST_DEPTH", 2)
    rng = random.Random(part)
    words = [f"w{k}" for k in range(60)]
    texts = ODD + [" ".join(rng.choices(words, [1 / (k + 1) for k in range(60)], k=rng.randint(1, 40))) for _ in range(400)]
    texts += texts[20:30] * 15
    queries = [(k, " ".join(rng.choices(words, k=6))) for k in range(12)] + [(50, "a É zz"), (51, None), (52, "--"), (53, "new")]
    asked = spark.createDataFrame(queries, "item_id int, text string")
    got = search.search(documents(spark, texts).repartition(3), asked, k=7).collect()
    assert sorted(map(tuple, got)) == best_by_brute_force(texts, queries, 7)


def test_search_stops_before_the_lists_end():
    rng = np.random.default_rng(1)
    documents, terms = 20_000, 4
    impact = rng.integers(1, 1000, documents * terms)
    impact[:40 * terms] = 5000
    lists = search.ImpactLists(np.tile(np.arange(terms), documents), impact, np.full(documents, terms), terms)
    reads = []
    lists.sizes = type("Counted", (), {"__getitem__": lambda _, k: reads.append(len(k)) or np.full(len(k), terms),
                                       "__len__": lambda _: documents})()
    found, scores = lists.best(np.arange(terms), np.ones(terms, np.int64), 20, 0)
    assert found.tolist() == list(range(20)) and set(scores) == {5000 * terms}
    assert sum(reads) < documents / 20


def test_clusters_equal_plain_lloyd(spark, monkeypatch):
    monkeypatch.setattr(centroids, "TILE", 50)
    monkeypatch.setattr(centroids, "BLOCK_COLUMNS", 3)
    rng = np.random.default_rng(7)
    values = (rng.normal(0, 1, (300, 8)) + 3 * rng.integers(0, 4, (300, 1))).astype(np.float32)
    values[40:60] = values[40]
    rows = [(k, v.tolist(), "x") for k, v in enumerate(values)]
    odd = [(900, None, "x"), (901, [1.0] * 7, "x"), (902, [1.0] * 7 + [None], "x"), (903, [float("nan")] * 8, "x"),
           (904, [float("inf")] * 8, "x"), (905, [], "x")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, cluster string").repartition(3)
    found, centres = centroids.cluster_vectors(table, dims=8, clusters=6, rounds=3)

    whole = np.floor(values.astype(np.float64) * 256).astype(np.int64)
    own = whole[sorted(range(300), key=lambda k: hashlib.sha256(f"2:{k}".encode()).hexdigest())[:6]]
    for last in (False, False, False, True):
        distance = ((whole[:, None] - own) ** 2).sum(axis=2)
        cluster = distance.argmin(axis=1)
        if not last:
            own = np.array([whole[cluster == k].sum(axis=0) // max(1, (cluster == k).sum()) if (cluster == k).any() else c
                            for k, c in enumerate(own)])
    assert (centres == own).all()
    assert sorted(map(tuple, found.collect())) == [(k, int(c), int(distance[k, c])) for k, c in enumerate(cluster)]
    assert centroids.cluster_vectors(table.where("vec_id > 899"), dims=8)[0].count() == 0
    few = centroids.cluster_vectors(table.where("vec_id < 3"), dims=8)[0]
    assert sorted(r.distance for r in few.collect()) == [0, 0, 0]


def mapped_model(folder, **settings):
    """The usual model with a compiled character map for compatibility forms."""
    proto = model_pb2.ModelProto()
    with open(tokens.default_model(), "rb") as f:
        proto.ParseFromString(f.read())
    proto.normalizer_spec.ParseFromString(
        sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_normalizer_spec())
    for name, value in settings.items():
        setattr(proto.normalizer_spec, name, value)
    path = f"{folder}/mapped.model"
    with open(path, "wb") as f:
        f.write(proto.SerializeToString())
    return path


@pytest.mark.parametrize("trim", [None, False, True])
def test_pieces_and_their_places_equal_the_library(scratch, trim):
    path = tokens.default_model() if trim is None else mapped_model(
        scratch, remove_extra_whitespaces=trim, add_dummy_prefix=trim, escape_whitespaces=True)
    library, model = sentencepiece.SentencePieceProcessor(model_file=path), pieces.Model(path)
    rng = random.Random(4)
    signs = [*" \n\t▁aeo.,=1é日ﬁ½Ａ　ｶﾞ́​­", "the", " of", "\U0001F600"]
    texts = [t or "" for t in ODD] + ["<s> </s>", "a\0b"] + ["".join(rng.choices(signs, k=rng.randint(0, 60))) for _ in range(1500)]
    ids, first, last, counts = model.encode(texts)
    at = 0
    for text, n in zip(texts, counts):
        own = library.encode(text, return_type="proto").pieces
        assert ids[at:at + n].tolist() == [1, *(p.id for p in own), 2]
        assert [*zip(first[at + 1:at + n - 1], last[at + 1:at + n - 1])] == [(p.begin, p.end) for p in own]
        assert model.decode(ids[at:at + n]) == library.decode(ids[at:at + n].tolist())
        at += n


def test_decoding_any_ids_equals_the_library():
    library, model = sentencepiece.SentencePieceProcessor(model_file=tokens.default_model()), pieces.Model(tokens.default_model())
    rng = random.Random(5)
    for _ in range(3000):
        ids = [rng.randrange(32000 if rng.random() < 0.4 else 270) for _ in range(rng.randint(0, 12))]
        assert model.decode(np.array(ids, np.int64)) == library.decode(ids)


def test_encoded_table(spark):
    path = tokens.default_model()
    encoded = pieces.encode(documents(spark, ODD), path)
    rows = encoded.select("*", pieces.decoded(F.col("ids"), path).alias("back")).collect()
    digests = {r.doc_id: r for r in pieces.digests(documents(spark, ODD), path).collect()}
    assert len(rows) == len(ODD)
    for r in rows:
        text = (ODD[r.doc_id] or "").encode()
        assert r.back == text.decode() and r.ids[0] == 1 and r.ids[-1] == 2
        assert b"".join(text[a:b] for a, b in zip(r.first_byte, r.last_byte)) == text
        assert digests[r.doc_id].ids_sha256 == hashlib.sha256(np.array(r.ids, "<u4").tobytes()).hexdigest()
        assert digests[r.doc_id].places_sha256 == hashlib.sha256(np.array(r.last_byte, "<u4").tobytes()).hexdigest()
        assert digests[r.doc_id].decoded_sha256 == hashlib.sha256(text).hexdigest()
        assert digests[r.doc_id].n_tokens == len(r.ids)
    assert pieces.encode(documents(spark, []), path).count() == 0


def test_long_texts_are_encoded_in_portions(monkeypatch):
    path = tokens.default_model()
    text = "some words  and = signs " * 300
    whole = pieces.Model(path).encode([text, "x"])
    monkeypatch.setattr(pieces, "PORTION", re.compile(pieces.PORTION.pattern.replace("1000000", "100"), re.DOTALL))
    monkeypatch.setattr(pieces, "SLICE_BYTES", 500)
    for a, b in zip(whole, pieces.Model(path).encode([text, "x"])):
        assert (a == b).all()
