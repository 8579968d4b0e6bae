"""Skew-safe operators against brute-force answers on rows built here.

Each table has one hot key holding most rows, ties in time, NULLs and rows
on both sides of midnight.
"""

import datetime as dt
import random

import pytest


from ledgerwork.operators import timeline
from ledgerwork.operators.dedup import dedup_by_key, keep_first
from ledgerwork.operators.graph import linked_components
from ledgerwork.operators.ranking import count_below
from ledgerwork.operators.timeline import running_sum, sessions, trailing_count

T0 = dt.datetime(2024, 3, 9, 23, 40)


def timeline_rows(n=400, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        acct = 1 if rnd.random() < 0.6 else rnd.randint(2, 6)
        t = T0 + dt.timedelta(seconds=rnd.choice([0, 60, 300, 600, 1800, 1801, 3600]) * rnd.randint(0, 8))
        rows.append((i, acct, t, rnd.randint(-50, 50)))
    return rows


def frame(spark, rows):
    return spark.createDataFrame(rows, "id long, acct long, t timestamp_ntz, v long")


def test_running_sum_matches_brute_force(spark):
    rows = timeline_rows()
    df = frame(spark, rows)
    got = {r["id"]: r["run"] for r in running_sum(df, "acct", ["t", "id"], "v", "run").collect()}
    want = {}
    for acct in {r[1] for r in rows}:
        total = 0
        for r in sorted((r for r in rows if r[1] == acct), key=lambda r: (r[2], r[0])):
            total += r[3]
            want[r[0]] = total
    assert got == want


def test_trailing_count_matches_brute_force(spark):
    rows = timeline_rows()
    df = frame(spark, rows)
    w = 600
    got = {r["id"]: r["c"] for r in trailing_count(df, "acct", "t", "id", w * 1_000_000, "c").collect()}
    want = {r[0]: sum(1 for o in rows if o[1] == r[1] and
                      r[2] - dt.timedelta(seconds=w) <= o[2] <= r[2]) for r in rows}
    assert got == want


def test_trailing_count_keeps_rows_without_time_and_drops_those_without_key_or_id(spark):
    later = T0 + dt.timedelta(seconds=600)
    rows = [(1, 1, T0, 0), (2, 1, later, 0), (3, 1, None, 0), (4, 1, None, 0), (5, None, T0, 0), (None, 1, T0, 0)]
    got = trailing_count(frame(spark, rows), "acct", "t", "id", 600_000_000, "c").select("id", "c").collect()
    assert sorted(map(tuple, got)) == [(1, 2), (2, 3), (3, 2), (4, 2)]
    assert trailing_count(frame(spark, []), "acct", "t", "id", 600_000_000, "c").collect() == []


def test_trailing_count_computes_its_input_once(spark, scratch, monkeypatch):
    frame(spark, timeline_rows()).write.parquet(f"{scratch}/t")
    plans, checkpointed = [], timeline.checkpointed

    def planned(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return df

    monkeypatch.setattr(timeline, "checkpointed", lambda df: checkpointed(planned(df)))
    planned(trailing_count(spark.read.parquet(f"{scratch}/t"), "acct", "t", "id", 600_000_000, "c"))
    assert [p.count("FileScan parquet") for p in plans] == [1, 0]


def test_sessions_match_brute_force(spark):
    rows = timeline_rows()
    df = frame(spark, rows)
    gap = 1800
    got = {r["id"]: r["session_start"] for r in
           sessions(df, "acct", "t", "id", gap * 1_000_000).collect()}
    want = {}
    for acct in {r[1] for r in rows}:
        prev, start = None, None
        for r in sorted((r for r in rows if r[1] == acct), key=lambda r: (r[2], r[0])):
            if prev is None or (r[2] - prev).total_seconds() > gap:
                start = r[2]
            want[r[0]] = start
            prev = r[2]
    assert got == want


def test_count_below_matches_brute_force(spark):
    rnd = random.Random(3)
    vals = [rnd.choice([1, 1, 1, 2, 5, 9, None]) for _ in range(300)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "id long, v long")
    up = {r["id"]: r["w"] for r in count_below(df, "v", "w").collect()}
    down = {r["id"]: r["w"] for r in count_below(df, "v", "w", descending=True).collect()}
    for i, v in enumerate(vals):
        if v is None:
            assert up[i] is None and down[i] is None
        else:
            assert up[i] == sum(1 for o in vals if o is not None and o < v)
            assert down[i] == sum(1 for o in vals if o is not None and o > v)


def test_weighted_count_below_gives_dense_offsets(spark):
    df = spark.createDataFrame([(i, (i % 3) + 1) for i in range(1, 50)], "id long, k int")
    got = {r["id"]: r["off"] for r in count_below(df, "id", "off", weight="k").collect()}
    acc = 0
    for i in range(1, 50):
        assert got[i] == acc
        acc += (i % 3) + 1


def test_linked_components_follow_long_chains(spark):
    # A chain a0-d0-a1-d1-...-a30 plus a separate pair and a hot shared device.
    links = [(f"A{i:02d}", f"D{i:02d}") for i in range(30)]
    links += [(f"A{i + 1:02d}", f"D{i:02d}") for i in range(30)]
    links += [("B1", "X"), ("B2", "X"), ("C1", "Y")]
    df = spark.createDataFrame(links, "account_id string, device_id string")
    got = {r[0]: r[1] for r in linked_components(df, "account_id", "device_id").collect()}
    assert {got[f"A{i:02d}"] for i in range(31)} == {"A00"}
    assert got["B1"] == got["B2"] == "B1"
    assert got["C1"] == "C1"


def test_dedup_is_deterministic_and_partition_independent(spark):
    rows = [(1, "b", 2), (1, "a", None), (1, "a", 1), (None, "z", 0), (2, "q", 5), (2, "q", 5)]
    df = spark.createDataFrame(rows, "k long, x string, y long")
    one = sorted(tuple(r) for r in dedup_by_key(df, "k").collect())
    many = sorted(tuple(r) for r in dedup_by_key(df.repartition(5), "k").collect())
    assert one == many == [(1, "a", 1), (2, "q", 5)]


def test_keep_first_counts_null_as_a_key(spark):
    rows = [("t1", 3), ("t1", 1), (None, 2), (None, 5), ("t2", 4)]
    df = spark.createDataFrame(rows, "k string, pos long")
    got = {r["k"]: r["pos"] for r in keep_first(df, "k", "pos").collect()}
    assert got == {None: 2, "t1": 1, "t2": 4}


def test_missing_references_are_listed_once_each(spark):
    from ledgerwork.plans import checks
    day = dt.date(2024, 1, 1)
    fact = spark.createDataFrame(
        [(1, 10, 1, 1, day), (2, 99, 1, None, day), (3, 10, 1, 1, None)],
        "transaction_id long, account_id long, branch_id long, channel_id long, transaction_date date")
    one = spark.createDataFrame([(1,)], "id long")
    got = checks.orphan_fact_references(
        fact, spark.createDataFrame([(10,)], "account_id long"), one.toDF("branch_id"),
        one.toDF("channel_id"), spark.createDataFrame([(day,)], "full_date date"))
    assert {tuple(r) for r in got.collect()} == {
        (2, "account", "99"), (2, "channel", None), (3, "date", None)}
