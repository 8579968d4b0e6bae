"""Investigation tables, version comparison and unbooked messages against brute force on small made-up rows and statements."""

import datetime as dt
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import oracle
from ledgerwork import jobs
from ledgerwork.functions import columns as C
from ledgerwork.operators.intervals import following_pairs, latest_before
from ledgerwork.plans import investigations as I
from ledgerwork.plans import versions as V
from ledgerwork.sources.tablestore import TableStore
from ledgerwork.streaming import monitors as SM


@pytest.mark.parametrize("job, sql", [
    (jobs.fraud_flag_balances, I.FRAUD_FLAG_BALANCES_SQL), (jobs.device_handovers, I.DEVICE_HANDOVERS_SQL),
    (jobs.streaming_unbooked_messages, SM.STREAMING_UNBOOKED_MESSAGES_SQL)])
def test_jobs_equal_their_statements(spark, sf001, job, sql):
    rows = job(spark, sf001)
    oracle.assert_same(rows, sf001, sql)
    # A count reads none of the columns, which is another plan.
    assert rows.count() == len(rows.collect())


def test_latest_before_with_a_hot_key(spark):
    rng = random.Random(3)
    known = [(1 if k % 3 else rng.randint(2, 5), rng.randint(0, 200), k, f"v{k}") for k in range(900)]
    asked = [(rng.randint(1, 7), rng.randint(-5, 210), k) for k in range(300)]
    found = latest_before(spark.createDataFrame(asked, "key int, time int, n int"),
                          spark.createDataFrame(known, "key int, time int, id int, value string"), "key", "time", "id", "value")
    got = {r.n: r.found and r.found.value for r in found.collect()}
    assert got == {n: max(((t, i, v) for k, t, i, v in known if k == key and t <= time), default=(0, 0, None))[2]
                   for key, time, n in asked}


def test_following_pairs_with_a_hot_key(spark):
    rng = random.Random(4)
    rows = []
    for k in range(400):
        start = rng.randint(0, 3000)
        rows.append(("d" if k % 2 else f"d{k % 7}", f"a{rng.randint(0, 5)}", start, start + rng.choice([0, 0, 5, 90]), f"t{k}"))
    table = spark.createDataFrame(rows, "device string, account string, begin long, end long, id string")
    got = sorted((r.earlier.id, r.later.id) for r in following_pairs(table, "device", "account", "begin", "end", "id", 20).collect())
    assert got == sorted((a[4], b[4]) for a in rows for b in rows if a[0] == b[0] and a[1] != b[1]
                         and (a[2], a[4]) < (b[2], b[4]) and b[2] <= a[3] + 20)


@pytest.mark.parametrize("repeated", [True, False])
def test_risk_spread_equals_the_dense_solution(spark, repeated):
    rng = random.Random(5)
    rows = [(f"a{rng.randint(0, 19)}", rng.choice([None, "x", "d1", "d2", "d3", f"e{k}"]), rng.choice([None, "x", "i1", f"j{k % 9}"]),
             rng.choice([1, 1, None, 3]) if repeated else 1) for k in range(90)]
    rows += [("alone", None, None, 4 if repeated else 1), (None, "d1", "i1", 5)]
    got = I.feed_risk_spread(spark.createDataFrame(rows, "account_id string, device_id string, ip_address string, login_attempts int")).collect()
    names = sorted({r[0] for r in rows if r[0]})
    entities = sorted({(k, r[k]) for r in rows for k in (1, 2) if r[0] and r[k]})
    links = np.zeros((len(names), len(entities)))
    start = np.zeros(len(names))
    for r in rows:
        if r[0]:
            start[names.index(r[0])] += (r[3] or 0) > 1
            for k in (1, 2):
                if r[k]:
                    links[names.index(r[0]), entities.index((k, r[k]))] += 1
    start = start / start.sum() if start.any() else np.full(len(names), 1 / len(names))
    out = links.sum(axis=1)
    move = links / np.maximum(out, 1)[:, None] @ (links / links.sum(axis=0)).T + np.diag(out == 0)
    risk = np.linalg.solve(np.eye(len(names)) - 0.85 * move.T, 0.15 * start)
    assert [r.account_id for r in sorted(got)] == names
    assert np.allclose([r.start_risk for r in sorted(got)], start, atol=1e-12)
    assert np.allclose([r.risk for r in sorted(got)], risk, atol=1e-10) and abs(sum(r.risk for r in got) - 1) < 1e-9


def test_version_changes(spark, sf0001, scratch):
    raw = spark.read.parquet(os.path.join(sf0001, "customer_extracts.parquet"))
    dates = sorted(r[0] for r in raw.select("extract_date").distinct().collect())
    dates = [dates[0], dates[-1]]
    two = raw.where(F.col("extract_date").isin(dates))
    got = V.warehouse_version_changes(spark, two, scratch)
    old, new = ({r.customer_id: r for r in V.customers_of(raw, date).collect()} for date in dates)
    expected = {(k, "added", ()) for k in new.keys() - old.keys()} | {(k, "removed", ()) for k in old.keys() - new.keys()}
    for k in old.keys() & new.keys():
        if changed := tuple(c for c in V.COMPARED if old[k][c] != new[k][c]):
            expected.add((k, "changed", changed))
    assert {(r.customer_id, r.change, tuple(r.changed_columns)) for r in got.collect()} == expected
    assert {change for _, change, _ in expected} >= {"added", "changed"}
    back = {(r.customer_id, r.change) for r in V.warehouse_version_changes(spark, raw, scratch, dates[1], dates[0]).collect()}
    turned = {"added": "removed", "removed": "added", "changed": "changed"}
    assert back == {(k, turned[change]) for k, change, _ in expected}
    # The first two versions can still be read.
    assert TableStore(spark, scratch).read_version("dim_customers", 1).count() == len(old)
    one = raw.where(F.col("extract_date") == dates[0])
    assert V.warehouse_version_changes(spark, one, scratch).count() == 0


def test_unbooked_messages_are_taken_back(spark, scratch):
    source, work = os.path.join(scratch, "source"), os.path.join(scratch, "work")

    def deliver(messages, bookings):
        rows = [(k, 2, None, at) for k, at in messages]
        spark.createDataFrame(rows, "transaction_id long, channel_id long, transaction_at string, received_at string") \
            .write.mode("append").parquet(f"{source}/trx_messages.parquet")
        spark.createDataFrame([(k,) for k in bookings], "transaction_id long").write.mode("append") \
            .parquet(f"{source}/bank_transactions.parquet")
        SM.unbooked_messages(spark, source, work, f"{work}/_checkpoints").awaitTermination()
        return {r.transaction_id: (r.messages, r.first_received_at, r.last_received_at)
                for r in TableStore(spark, work).read("unbooked_messages").collect()}

    nine, ten = "2025-01-01 09:00:00", "2025-01-01 10:00:00"
    first, last = dt.datetime(2025, 1, 1, 9), dt.datetime(2025, 1, 1, 10)
    assert deliver([(1, nine), (2, ten), (2, ten), (None, nine)], [3]) == {1: (1, first, first), 2: (2, last, last)}
    assert deliver([(2, nine), (3, nine), (4, None)], [1, None]) == {2: (3, first, last), 4: (1, None, None)}
    assert deliver([(5, ten)], [2, 2]) == {4: (1, None, None), 5: (1, last, last)}


def test_merge_follows_a_replaced_extract(spark, sf0001, scratch):
    rows = spark.read.parquet(os.path.join(sf0001, "bank_transactions.parquet"))
    target = f"{scratch}/bank_transactions.parquet"
    rows.write.parquet(target)
    whole = jobs.incremental_fact_merge(spark, scratch).count()
    half = rows.where("transaction_id % 2 = 0")
    half.write.mode("overwrite").parquet(target)
    spark.catalog.refreshByPath(target)
    left = jobs.incremental_fact_merge(spark, scratch).count()
    assert left == half.select("transaction_id").distinct().count() < whole


def test_plain_number_texts(spark):
    # Made-up texts, some of them not plain numbers.
    texts = ["25", "25.0", " 7 ", "1e3", "1,234.50", "-0.005", "oops", None, "1" * 29, ".5", "3."]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [None if r[0] is None else str(r[0]) for r in rows.select(C.lenient_decimal(F.col("t"))).collect()]
    assert got == ["25.00", "25.00", "7.00", None, None, "-0.01", None, None, None, "0.50", "3.00"]
    whole = [r[0] for r in rows.where("t not in ('.5', '-0.005') and length(t) < 20 or t is null")
             .select(C.lenient_whole_number(F.col("t"), "smallint", "t")).collect()]
    assert whole == [25, 25, 7, None, None, None, None, 3]
    for bad in ("25.00000000001", "1" * 29, "40000", "0.5"):
        with pytest.raises(Exception, match="not a whole smallint"):
            spark.createDataFrame([(bad,)], "t string").select(C.lenient_whole_number(F.col("t"), "smallint", "t")).collect()


def test_history_of_a_published_warehouse(spark, sf0001, scratch):
    jobs.load_warehouse(spark, sf0001, scratch)
    for job in (jobs.customer_history_scd2, jobs.monthly_value_by_segment_at_time):
        assert sorted(map(str, job(spark, scratch).collect())) == sorted(map(str, job(spark, sf0001).collect()))
