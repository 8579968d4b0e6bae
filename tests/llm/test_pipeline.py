"""The whole chain of stages over a small folder of made-up tables; all texts and addresses are invented."""

import os
import random

import pytest

import corpus_pipeline

SYLLABLES = ["an", "th", "ou", "re", "in", "ble", "on", "st", "er", "wh", "ti", "sh", "lo", "ka", "mu", "pe"]


def prose(seed, words):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(words))


def written(spark, folder, documents, item):
    tables = {
        "documents": (documents, "doc_id long, text string, lang string, source string, n_chars int"),
        "labels": ([(k, 1, 0) for k in range(0, 600)], "doc_id long, quality int, toxic int"),
        "benchmark": ([(1, item), (2, None)], "item_id long, text string")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


@pytest.mark.parametrize("rows", [600, 0])
def test_every_stage_takes_effect(spark, scratch, rows):
    item = prose(9000, 50)
    texts = {k: prose(k, 80) for k in range(rows)}
    odd = {600: None, 601: "", 602: "too few words", 603: " ".join(w + "#$%" for w in prose(603, 80).split()),
           604: texts.get(5), 605: prose(605, 40) + " " + item + " " + prose(606, 40),
           607: prose(607, 40) + " " + item[:len(item) // 2] + " " + prose(608, 40),
           609: prose(609, 60) + " write to ann@example.com or call +1 (555) 010-9999 " + prose(610, 60)}
    documents = [(k, t, "en", f"s{k % 2}", None if t is None else len(t)) for k, t in {**texts, **(odd if rows else {})}.items()]
    documents += documents[7:9] + [(None, None, None, None, None)] * bool(rows)
    written(spark, scratch, documents, item)
    kept = spark.read.parquet(os.path.join(scratch, "documents.parquet"))
    held = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, scratch)
        assert kept.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        held[name] = {r.doc_id: r.text for r in kept.collect()}
    mixed = corpus_pipeline.run(spark, scratch)
    if not rows:
        assert mixed.count() == 0 and not any(held.values())
        return
    quality, copies, benchmark, personal = held.values()
    assert quality.keys() == set(range(600)) | {604, 605, 607, 609}
    assert quality.keys() - copies.keys() == {604}
    assert copies.keys() - benchmark.keys() == {605, 607}
    assert personal.keys() == benchmark.keys()
    assert "<email>" in personal[609] and "<phone>" in personal[609] and personal[3] == texts[3]
    result = {(r.doc_id, r.text) for r in mixed.collect()}
    assert result <= set(personal.items()) and len(result) > 300
