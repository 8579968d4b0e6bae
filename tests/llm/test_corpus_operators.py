"""Corpus operators against brute force, round trips and held-out accuracy, on small made-up rows.

All texts, addresses and card numbers here are invented for the tests.
"""

import gzip
import hashlib
import math
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerwork.llm import (chunks, decontaminate, jobs, language, licenses, mixing, personal, quality, simhash,
                            tokens, warc)
from ledgerwork.llm.forms import written_examples

DOCS = "doc_id long, text string, lang string, source string, mark long, kept string"
SYLLABLES = ["an", "th", "ou", "re", "in", "ble", "on", "st", "er", "wh", "ti", "sh", "lo", "ka", "mu", "pe"]


def prose(seed, words):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(words))


def rows_of(spark, texts, **more):
    """Documents with the given texts and columns whose names clash with those of the operators."""
    rows = [(k, t, more.get("lang", "en"), f"s{k % 3}", 7, "x") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


ODD = [None, "", " \n\t", "word", "word", "日本語 \U0001F600", "a" * 30_000, "x y " * 5_000]


def empty(spark):
    return spark.createDataFrame([], DOCS)


def odd_docs(spark):
    docs = rows_of(spark, ODD)
    nulls = spark.createDataFrame([(None, None, None, None, None, None), (None, "some text", None, None, None, None)], DOCS)
    return docs.unionByName(nulls).unionByName(docs.limit(3))


def test_tokens_equal_the_tokenizer(spark):
    import sentencepiece

    texts = [t for t in ODD if t] + ["  lead", "<s> </s>", "1234 ab\ncd", "ab" * 700] + [prose(k, 300) for k in range(5)]
    model = sentencepiece.SentencePieceProcessor(model_file=tokens.default_model())
    got = tokens.count_tokens(rows_of(spark, texts), tokens.default_model()).collect()
    assert {r.doc_id: r.n_tokens for r in got} == {k: len(model.encode(t)) for k, t in enumerate(texts)}
    assert {r.doc_id: r.n_bytes for r in got} == {k: len(t.encode()) for k, t in enumerate(texts)}


def test_tokens_of_long_runs(spark):
    import sentencepiece

    rng = random.Random(2)
    texts = ["a" * 1_000_000, "=" * 80_000, "abcab" * 30_000, "x y " * 40_000, " " * 50_000,
             "".join(rng.choices("ab", k=30_000)), "a" * 5000 + "b" + "a" * 5000]
    model = sentencepiece.SentencePieceProcessor(model_file=tokens.default_model())
    assert tokens.compiled(tokens.default_model()).count(texts).tolist() == [len(model.encode(t)) for t in texts]


def test_simhash_components_equal_brute_force(spark):
    base = prose(1, 400)
    texts = [base, base, base.replace(base.split()[50], "changed", 1), prose(2, 300), "", None, "One two", "one TWO"]
    texts += [prose(k, 60) for k in range(3, 40)]
    got = {r.doc_id: r for r in simhash.near_duplicates(rows_of(spark, texts)).collect()}
    marks = [int(got[k].fingerprint, 16) for k in range(len(texts))]
    label = list(range(len(texts)))
    for _ in label:
        label = [min(label[j] for j, m in enumerate(marks) if bin(m ^ marks[k]).count("1") <= 3) for k in range(len(marks))]
    assert [got[k].component_id for k in range(len(texts))] == label
    assert got[0].component_id == got[1].component_id == 0 and got[4].fingerprint == "0" * 16
    assert got[7].component_id == 6
    kept = simhash.keep_one_of_each(rows_of(spark, texts))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(label)) and kept.columns == rows_of(spark, []).columns


def test_crowded_simhash_tiles_lose_no_link(spark):
    rng = np.random.default_rng(5)
    centre = int(rng.integers(0, 1 << 62))
    near = {centre ^ (1 << int(a)) ^ (1 << int(b)) for a, b in rng.integers(0, 40, (300, 2))}
    far = [int(x) for x in rng.integers(0, 1 << 62, 300)]
    marks = spark.createDataFrame([(m,) for m in {*near, *far}], "mark long")
    links = simhash.close_links(marks, 3, tile=8).collect()
    root = {m: m for m in {*near, *far}}

    def top(m):
        while root[m] != m:
            m = root[m]
        return m

    for r in links:
        root[max(top(r.mark), top(r.hub))] = min(top(r.mark), top(r.hub))
    assert len({top(m) for m in near}) == 1
    assert len({top(m) for m in far}) == len(far)


def test_benchmark_passages_with_edits(spark):
    item = prose(10, 40)
    edited = item.replace(item.split()[5], "zz", 1)[:-3] + "qqq"
    texts = [prose(11, 100) + " " + item.upper() + " " + prose(12, 100), edited, prose(13, 300), None, "", item[:60]]
    bench = spark.createDataFrame([(7, item), (8, "short"), (9, None)], "item_id long, text string")
    got = {r.doc_id: r for r in decontaminate.find_passages(rows_of(spark, texts), bench).collect()}
    assert set(got) == {0, 1} and got[0].edits == 0 and 0 < got[1].edits <= len(item) // 10
    assert texts[0][got[0].start:got[0].end].lower() == item
    left = decontaminate.without_benchmark(rows_of(spark, texts), bench)
    assert sorted(r.doc_id for r in left.collect()) == [2, 3, 4, 5]


def fewest_edits(item, text):
    """Edits of the item's best occurrence anywhere in the text, by the plain distance table."""
    row = [0] * (len(text) + 1)
    for k, a in enumerate(item, 1):
        last, row = row, [k]
        for j, b in enumerate(text, 1):
            row.append(min(last[j - 1] + (a != b), last[j] + 1, row[-1] + 1))
    return min(row)


def test_whole_benchmark_passages_equal_a_plain_distance_table():
    rng = random.Random(12)
    items = [prose(k, 8)[:rng.randint(24, 60)] for k in range(12)]
    passages = decontaminate.Passages(items, 0.1)
    for _ in range(150):
        k = rng.randrange(len(items))
        quote = list(items[k])
        for _ in range(rng.randint(0, 8)):
            at = rng.randrange(len(quote))
            quote[at:at + rng.randint(0, 1)] = rng.choice(["", "x", "th"])
        text = prose(rng.randrange(10 ** 6), 4) + "".join(quote) + prose(rng.randrange(10 ** 6), 4)
        found = {p: edits for p, _, _, edits, whole in passages.find(text) if whole}
        for p, item in enumerate(items):
            edits = fewest_edits(item, text)
            assert found.get(p) == (edits if edits <= passages.budget[p] else None)


def test_partial_benchmark_quotes(spark):
    item, other = prose(10, 50), prose(20, 50)
    half = len(item) // 2
    texts = [prose(1, 60) + " " + item[:half] + " " + prose(2, 60), item[half:], prose(3, 50) + item[half // 2:][:half],
             item + " " + other[:half], prose(4, 200), item[:40]]
    bench = spark.createDataFrame([(7, item), (8, other)], "item_id long, text string")
    got = sorted((r.doc_id, r.item_id, r.whole) for r in decontaminate.find_passages(rows_of(spark, texts), bench).collect())
    assert got == [(0, 7, False), (1, 7, False), (2, 7, False), (3, 7, True), (3, 8, False)]
    left = decontaminate.without_benchmark(rows_of(spark, texts), bench)
    assert sorted(r.doc_id for r in left.collect()) == [4, 5]


@pytest.mark.parametrize("most_common", [1, 1000])
def test_shared_passages_survive_shifts(spark, monkeypatch, most_common):
    monkeypatch.setattr(chunks, "MOST_COMMON", most_common)
    shared = [prose(100 + k, 60) for k in range(30)]
    texts = [prose(k, 80) + " " + s + " " + prose(500 + k, 50) for k, s in enumerate(shared)]
    texts += [prose(900 + k, 33 + k) + " " + s for k, s in enumerate(shared)] + [prose(2000 + k, 200) for k in range(20)]
    got = chunks.repeated_passages(rows_of(spark, texts)).collect()
    found = {r.doc_id for r in got}
    assert found == set(range(30, 60))
    for r in got:
        assert r.first_doc_id == r.doc_id - 30 and texts[r.doc_id][r.start:r.end] in texts[r.first_doc_id]


def test_cuts_come_regularly_and_depend_on_the_text_nearby():
    def ends(text):
        return chunks.cuts(np.frombuffer(text.encode(), np.uint8)).tolist()

    text = prose(1, 2000) + "é€😀" * 300 + "again and " * 400 + "a" * 3000
    data = text.encode()
    found = ends(text)
    sizes = np.diff(found[:-1])
    assert sizes.min() >= chunks.AROUND and sizes.max() < 12 * chunks.AROUND
    assert "".join(data[a:b].decode() for a, b in zip([0, *found], found)) == text
    moved = {at - 7 for at in ends("Before " + text)}
    assert len(set(found) - moved) <= 2
    assert ends("") == [] and ends("é") == [2]


def test_shared_passages_of_repeated_words(spark):
    texts = [prose(1, 90) + " so on," * 60, prose(2, 70) + " so on," * 50 + " " + prose(3, 40), prose(4, 200)]
    got = chunks.repeated_passages(rows_of(spark, texts)).collect()
    assert sorted((r.doc_id, r.first_doc_id) for r in got) == [(0, 0), (1, 0)]


def test_passages_repeated_inside_a_document(spark):
    passage, common = prose(1, 60), prose(2, 12)
    texts = [prose(3, 50) + " " + common + " " + prose(4, 50),
             " ".join([passage, common, passage, prose(5, 80), passage, common, passage]),
             prose(6, 40) + " " + passage + " " + prose(7, 90) + " " + passage]
    docs = rows_of(spark, texts)
    got = sorted((r.doc_id, r.first_doc_id, r.start, r.end) for r in chunks.repeated_passages(docs.union(docs)).collect())
    assert [g[:2] for g in got] == [(1, 1), (1, 1), (2, 1), (2, 1)]
    for _, first, start, end in got[:2]:
        assert texts[1].index(texts[1][start:end]) < start
    # Words that an earlier document has too do not cut the repeated passage in two.
    assert got[1][2] < texts[1].rindex(common) and texts[1].rindex(common) + len(common) < got[1][3]


PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain_spans(text):
    spans = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m.group())
            if (kind == "email" or kind == "ip" and max(map(int, m.group().split("."))) <= 255
                    or kind == "card" and 13 <= len(digits) <= 19 and personal.luhn(digits)
                    or kind == "phone" and 9 <= len(digits) <= 15):
                spans.append((kind, *m.span()))
    return spans


def test_personal_patterns_and_field(spark):
    rng = random.Random(3)
    alphabet = ["@", ".", "a", "b@c.de", "1.2.3.4", "4111 1111 1111 1111", "+1 (555) 010-9999", " ", "-", "12", "é"]
    for _ in range(2000):
        text = "".join(rng.choices(alphabet, k=12))
        assert personal.pattern_spans(text) == plain_spans(text), text
    card = "4111111111111111"
    texts = [f"{prose(k, 8)} {form} {prose(k + 99, 8)}" for k, form in enumerate(
        [card, "ann@example.com", "203.0.113.7", "+1 (555) 010-9999", "version 2.0"] * 60)]
    field = personal.train(personal.labelled_windows(rows_of(spark, texts)))
    probe = rows_of(spark, [f"Pay {card} {card} now", "plain words only", None, "Version 2.0."])
    got = {r.doc_id: r for r in personal.find_personal(probe, field).collect()}
    assert got[0].n_card == 2 and [got[k].spans for k in (1, 2, 3)] == ["", "", ""]
    masked = {r.doc_id: r.text for r in personal.redact(probe, field).collect()}
    assert masked[0] == "Pay <card> <card> now" and masked[1] == "plain words only" and masked[2] is None


def test_field_finds_forms_that_the_patterns_miss(spark):
    """Held-out rows with new words and numbers, all made up, and dates, amounts and the like between them."""
    field = personal.train(personal.labelled_windows(rows_of(spark, [prose(k, 20) for k in range(50)])))
    rows = written_examples(2000, seed=99)
    found = {(k, *s) for k, spans in enumerate(field.spans([t for t, _ in rows])) for s in spans}
    there = {(k, *s) for k, (text, spans) in enumerate(rows) for s in spans if personal.plausible(s[0], text[s[1]:s[2]])}
    missed = {(k, *s) for k, kind, *s in there if (kind, *s) not in personal.pattern_spans(rows[k][0])}
    assert len(missed) > 0.8 * len(there)
    assert len(found & there) > 0.9 * len(there) and len(found & there) > 0.9 * len(found)
    plain = rows_of(spark, ["Call (555) 010-9999 or write to ann.lee @ example.org today", "On 2024-03-01 10:30:00 we sold 1,250.00 units"])
    assert [r.text for r in personal.redact(plain, field).orderBy("doc_id").collect()] == [
        "Call <phone> or write to <email> today", "On 2024-03-01 10:30:00 we sold 1,250.00 units"]


def test_personal_counts_are_those_of_the_patterns(spark, scratch, monkeypatch):
    """Forms that only the field finds are listed but not counted; all addresses and numbers are made up."""
    texts = ["Call (555) 010-9999 or write to ann.lee @ example.org today", "Call +1 (555) 010-9999 or write to ann@example.org", None]
    rows_of(spark, texts).write.parquet(f"{scratch}/documents.parquet")
    others = personal.labelled_windows(rows_of(spark, [prose(k, 20) for k in range(50)]))
    monkeypatch.setattr(personal, "labelled_windows", lambda docs: others)
    got = {r.doc_id: r for r in jobs.personal_data(spark, scratch).collect()}
    for k, text in enumerate(texts):
        base = plain_spans(text or "")
        assert [got[k][f"n_{kind}"] for kind in PATTERNS] == [sum(s[0] == kind for s in base) for kind in PATTERNS]
        assert got[k].base_sha256 == hashlib.sha256(",".join(f"{s}:{a}:{b}" for s, a, b in base).encode()).hexdigest()
    assert [s.split(":")[0] for s in got[0].spans.split(",")] == ["email", "phone"]


def test_labelled_windows_do_not_depend_on_partitions(spark):
    docs = rows_of(spark, [f"{prose(k, 20)} 4111 1111 {k} and ann{k}@example.com {prose(k + 99, 20)}" for k in range(300)])
    one, other = (sorted(map(str, personal.labelled_windows(docs.repartition(n), rows=50).collect())) for n in (1, 7))
    assert one == other and len(one) == 50


def test_mix_reaches_weights_and_repeats_itself(spark):
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.lit("ten bytes!").alias("text"),
                                    F.when(F.col("id") < 5000, "big").otherwise("small").alias("source"), F.lit(1).alias("copy"))
    weights = spark.createDataFrame([("big", 1.0), ("small", 1.0)], "source string, weight double")
    mixed = mixing.mix(docs, weights)
    share = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert abs(share["big"] - 3000) < 220 and abs(share["small"] - 3000) < 220
    assert mixed.columns == [*docs.columns, "_copy"]
    again = mixing.mix(docs.repartition(5), weights)
    assert again.exceptAll(mixed).count() == 0
    large = mixing.mix(docs.limit(400), total=400 * 10 * 50.0)
    assert abs(large.count() - 20_000) < 700


def test_quality_counts_and_cutoffs(spark):
    lines = prose(5, 30)
    texts = [f"{lines}\n{lines}\n{prose(6, 200)}", "# $ * " * 10 + prose(7, 60), *ODD[:6], "x y " * 400]
    labels = spark.createDataFrame([(k, 1) for k in range(9)], "doc_id long, quality int")
    for r in quality.judge(rows_of(spark, texts), labels).collect():
        text = texts[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
        twice = {j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(k, k + 8)}
        full = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(full) - len(set(full)), len(twice))
        assert r.n_symbols == sum(text.count(c) for c in "#*$%&|<>")
        assert r.base_failed == (len(words) < 20 or 100 * len(twice) > 30 * len(words))


def test_quality_cutoffs_are_certified_per_stratum(spark):
    rng = random.Random(8)
    base = prose(1, 100).split()

    def with_symbols(n):
        return " ".join(w + "#" * (k < n) for k, w in enumerate(base))

    # "a" has enough labels for a cutoff, "b" rejects too many good documents early, "c" has too few labels.
    rows, labelled, expected = [], [], {}
    for lang, good, noisy in (("a", 400, 1), ("b", 400, 40), ("c", 60, 0)):
        for k in range(good + 30):
            symbols = 0 if k >= good else 30 if k < noisy else rng.randint(0, 4)
            symbols = 90 if k >= good + 15 else symbols
            rows.append((len(rows), with_symbols(symbols), lang, symbols))
            if k < good:
                labelled.append((rows[-1][0], 1))
    for lang in "abc":
        own = [r[3] for r in rows if r[2] == lang and r[0] in dict(labelled)]
        cutoff = None
        for tried in quality.CUTOFFS:
            above = sum(10 * s / 100 > tried for s in own)
            chance = sum(math.comb(len(own), k) * 0.02 ** k * 0.98 ** (len(own) - k) for k in range(above + 1))
            if chance > 0.05 / 3:
                break
            cutoff = tried
        expected |= {r[0]: cutoff is None or 10 * r[3] / 100 <= cutoff for r in rows if r[2] == lang}
    assert {r[2] for r in rows if not expected[r[0]]} == {"a", "b"}
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, m int")
    labels = spark.createDataFrame(labelled + [(len(rows) - 1, 0)], "doc_id long, quality int")
    assert {r.doc_id: r.kept for r in quality.judge(docs, labels).collect()} == expected
    left = quality.without_rejected(docs, labels)
    assert {r.doc_id for r in left.collect()} == {k for k, kept in expected.items() if kept} and left.columns == docs.columns


def late_labels(spark):
    """250,000 good labels, and documents for the 300 of them that come last by the hash of their ids; one more is noisy."""
    labels = spark.range(250_000).select(F.col("id").alias("doc_id"), F.lit(1).alias("quality"))
    ids = [r.doc_id for r in labels.orderBy(F.xxhash64("doc_id").desc()).limit(300).collect()]
    text = prose(1, 60)
    rows = [(k, text, "en") for k in ids] + [(-1, " ".join(w + "###" for w in text.split()), "en")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string"), labels


def test_every_label_counts_for_the_verdicts(spark):
    docs, labels = late_labels(spark)
    assert [r.doc_id for r in quality.judge(docs, labels).where("not kept").collect()] == [-1]


def test_every_label_counts_for_the_documents_left(spark):
    docs, labels = late_labels(spark)
    assert docs.exceptAll(quality.without_rejected(docs, labels)).select("doc_id").collect() == [(-1,)]


def test_bad_documents_of_every_language_are_rejected(spark, data_root):
    docs, labels = (jobs.table(spark, os.path.join(data_root, "sf0.1"), name) for name in ("documents", "labels"))
    found = (quality.judge(docs, labels).where(~F.col("base_failed")).join(docs.select("doc_id", "lang"), "doc_id")
             .join(labels, "doc_id").groupBy("lang").agg(
                 F.avg(F.when(F.col("quality") == 0, (~F.col("kept")).cast("int"))).alias("bad"),
                 F.avg(F.when(F.col("quality") == 1, (~F.col("kept")).cast("int"))).alias("good"))).collect()
    assert len(found) == 4
    for r in found:
        assert r.bad > 0.9 and r.good <= 0.02


@pytest.mark.parametrize("n, share, error", [(50, 0.1, 0.05), (400, 0.05, 0.001), (2000, 0.01, 0.0005), (3, 0.01, 0.01)])
def test_allowed_rejections_are_the_exact_binomial_bound(spark, n, share, error):
    from math import comb

    total, most = 0.0, -1
    for k in range(n):
        total += comb(n, k) * share ** k * (1 - share) ** (n - k)
        if total > error:
            break
        most = k
    got = spark.range(1).select(quality._allowed_rejections(F.lit(n), share, error).alias("m")).first().m
    assert got == most


def test_language_of_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    got = jobs.languages(spark, folder).join(jobs.table(spark, folder, "documents").select("doc_id", "lang"), "doc_id")
    held = got.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert held > 0.97
    trees = language.learn(rows_of(spark, [prose(1, 50)]))
    odd = {r.doc_id: r for r in language.identify(rows_of(spark, [None, "", "123 !", "the"]), trees).collect()}
    assert [odd[k].lang_pred for k in range(4)] == ["und", "und", "und", "en"] and odd[0].score == 0


def test_many_languages(spark):
    """200 made-up languages, each with syllables of its own."""
    def text(lang, seed):
        rng, own = random.Random(lang), random.Random(seed)
        syllables = ["".join(rng.choices("abcdefghijklmnoprstuvwxyz", k=3)) for _ in range(12)]
        return " ".join("".join(own.choices(syllables, k=2)) for _ in range(60))

    rows = [(k, text(k // 3, k), f"l{k // 3:03}", "s", 7, "x") for k in range(600)]
    trees = language.learn(spark.createDataFrame(rows, DOCS))
    probe = spark.createDataFrame([(k, text(k, 10_000 + k), None, "s", 7, "x") for k in range(200)], DOCS)
    assert all(r.lang_pred == f"l{r.doc_id:03}" for r in language.identify(probe, trees).collect())


def test_copies_take_no_places_of_other_texts(spark):
    texts = [prose(k, 40) for k in range(5)]
    probe = [prose(50, 30).encode()]
    plain, copied = (language.learn(rows_of(spark, texts * n), per_language=5) for n in (1, 40))
    assert copied.code_lengths(probe) == pytest.approx(plain.code_lengths(probe))


def test_code_lengths_are_those_of_plain_backoff():
    import pandas as pd

    text, order = b"abracadabra", 2
    counts = [("x", n, int.from_bytes(text[k:k + n], "big")) for n in range(1, order + 2) for k in range(len(text) - n + 1)]
    frame = pd.DataFrame(counts, columns=["lang", "length", "gram"]).groupby(["lang", "length", "gram"]).size().reset_index(name="n")

    def cost(before, char, length):
        if length < 0:
            return 8.0
        context = before[len(before) - length:]
        after = [text[k + length] for k in range(len(text) - length) if text[k:k + length] == context]
        if not after:
            return cost(before, char, length - 1)
        if char in after:
            return np.log2((len(after) + len(set(after))) / after.count(char))
        return np.log2((len(after) + len(set(after))) / len(set(after))) + cost(before, char, length - 1)

    for probe in (b"abra", b"cadz!", b"b"):
        expected = sum(cost(probe[:k], c, min(k, order)) for k, c in enumerate(probe))
        assert language.ContextTrees(frame, order).code_lengths([probe])[0, 0] == pytest.approx(expected, rel=1e-5)


def test_license_notices(spark):
    texts = [prose(k, 30) + "\n" + prose(k + 500, 20) for k in range(200)]
    texts[3] += "\nLicensed under the Apache License, Version 2.0."
    texts[5] = "Released under the MIT License.\n" + texts[5]
    texts[8] += "\nThe license plate of the car under the bridge"
    got = {(r.doc_id, r.line): r.family for r in licenses.find_licenses(rows_of(spark, texts)).collect()}
    assert got == {(3, 2): "apache", (5, 0): "mit"}


def test_neighbouring_license_families(spark):
    notices = {
        "lgpl": "This library is free software; you can redistribute it and/or\nmodify it under the terms of the GNU Lesser "
                "General Public\nLicense as published by the Free Software Foundation",
        "agpl": "This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU Affero "
                "General Public License as published",
        "gpl": "SPDX-License-Identifier: GPL-2.0-or-later", "isc": "SPDX-License-Identifier: ISC",
        "zlib": "Licensed under the zlib License.", "public": "This work is dedicated to the public domain."}
    # Made up: words of notices in another order or among others, and a licence that no notice names.
    scattered = ["All students have the rights reserved.", "The license under which it was released was not the mit one.",
                 "Licensed under the Sample License."]
    texts = [prose(k, 30) + "\n" + prose(k + 500, 20) for k in range(200)]
    for k, notice in enumerate([*notices.values(), "SPDX-License-Identifier: LGPL-3.0-or-later", *scattered]):
        texts[k] += "\n\n" + notice
    got = sorted((r.doc_id, r.family) for r in licenses.find_licenses(rows_of(spark, texts)).collect())
    assert got == [*enumerate(notices), (len(notices), "lgpl")]


def test_reserved_rights(spark):
    texts = [prose(k, 30) + "\n" + prose(k + 500, 20) for k in range(200)]
    for k in range(0, 100, 2):
        texts[k] += "\nAll rights reserved."
    texts[1] = "Copyright (c) 2020 Example Ltd. All rights\nreserved.\n" + texts[1]
    texts[3] += "\nUnauthorized copying of this file, via any medium,\nis strictly prohibited."
    got = {(r.doc_id, r.line): r.family for r in licenses.find_licenses(rows_of(spark, texts)).collect()}
    assert got == {**{(k, 2): "reserved" for k in range(0, 100, 2)}, (1, 0): "reserved", (3, 2): "reserved"}


WRAPPED = {
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell""",
    "bsd": """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:""",
    "gpl": """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or""",
}


def test_wrapped_license_notices(spark):
    texts = [prose(k, 30) + "\n" + prose(k + 500, 20) for k in range(200)]
    for k, notice in enumerate(WRAPPED.values()):
        texts[k] += "\n\n" + notice + "\n\n" + prose(k + 900, 20)
        texts[10 + k] = prose(k, 700) + " of the\n" + notice + "\n" + notice + "\n" + prose(k + 900, 700)
    # Made up: the words of a notice, but in two paragraphs.
    texts[20] += "\nReleased under\n\nthe MIT License"
    got = sorted((r.doc_id, r.line, r.family) for r in licenses.find_licenses(rows_of(spark, texts)).collect())
    sizes = [n.count("\n") + 1 for n in WRAPPED.values()]
    assert got == [*((k, 3, family) for k, family in enumerate(WRAPPED)),
                   *((10 + k, line, family) for k, family in enumerate(WRAPPED) for line in (1, 1 + sizes[k]))]


@pytest.mark.parametrize("most_common", [1, 1000])
def test_archives_round_trip(spark, scratch, monkeypatch, most_common):
    monkeypatch.setattr(warc, "MOST_COMMON", most_common)
    pages = [(1, "http://b.example.com/x?q=1", "<p>same</p>"), (2, "https://a.example.com:80/", "<p>same</p>"),
             (3, None, None), (4, "http://b.example.com/x?q=1", "é\r\n\r\nlong " * 500), (5, "http://c.example.org", "")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    folder = warc.new_folder(spark, scratch)
    index = warc.write_index(warc.write_archives(frame, folder), folder)
    got = {int(r.page_id): r for r in warc.read_captures(frame, index).collect()}
    assert len(got) == 5 and got[4].html == pages[3][2] and got[1].html == "<p>same</p>"
    assert [(k, got[k].record_type, got[k].refers_to) for k in (1, 2, 3, 5)] == [
        (1, "response", None), (2, "revisit", "1"), (3, "response", None), (5, "revisit", "3")]
    assert got[2].payload_bytes == 11 and got[2].payload_digest == warc.payload_digest(b"<p>same</p>")
    one = warc.read_captures(frame.where("page_id = 1"), index)
    assert sorted(int(r.page_id) for r in one.collect()) == [1, 4]
    archive = next(f for f in os.listdir(folder) if f.endswith(".warc.gz"))
    assert gzip.open(os.path.join(folder, archive)).read().startswith(b"WARC/1.1\r\n")


@pytest.mark.parametrize("make", [empty, odd_docs])
def test_odd_and_empty_tables(spark, make):
    docs = make(spark)
    n = docs.count()
    labels = spark.createDataFrame([(None, None), (1, None), (2, 1), (2, 0)], "doc_id long, quality int")
    bench = spark.createDataFrame([], "item_id long, text string")
    field = personal.train(personal.labelled_windows(docs))
    trees = language.learn(docs)
    for per_row in (simhash.near_duplicates(docs), tokens.count_tokens(docs, tokens.default_model()),
                    quality.judge(docs, labels), personal.find_personal(docs, field), language.identify(docs, trees)):
        assert per_row.count() == n
    assert decontaminate.find_passages(docs, bench).count() == 0
    assert decontaminate.without_benchmark(docs, bench).count() == n
    assert personal.redact(docs, field).count() == n
    # Only the two texts of one or two words over and over repeat a passage, each its own.
    repeated = {(r.doc_id, r.first_doc_id) for r in chunks.repeated_passages(docs).collect()}
    assert repeated == ({(6, 6), (7, 7)} if n else set())
    assert licenses.find_licenses(docs).count() == 0
    assert set(mixing.mix(docs).columns) == {*docs.columns, "copy"} and mixing.mix(docs).count() >= 0
    assert quality.without_rejected(docs, labels).columns == docs.columns
    assert simhash.keep_one_of_each(docs).columns == docs.columns and simhash.keep_one_of_each(docs).count() <= n
