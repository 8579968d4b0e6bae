"""What stays right when loads fail, streams stop, and rows arrive out of order."""

import datetime as dt
import os
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from ledgerwork import jobs
from ledgerwork.plans import checks as Q
from ledgerwork.plans import warehouse as W
from ledgerwork.settings import job_dir
from ledgerwork.sources.tablestore import TableStore
from ledgerwork.streaming import monitors as SM

FACT = "transaction_id long, transaction_at timestamp_ntz, amount decimal(18,2), channel_id long"
LABEL = "transaction_id long, is_fraud boolean, fraud_score decimal(5,4), flagged_at timestamp_ntz"


def at(day, hour=0):
    return dt.datetime(2024, 1, 1) + dt.timedelta(days=day, hours=hour)


def test_labels_and_facts_match_in_any_order_of_arrival(spark, scratch):
    facts, labels, out, ckpt = (os.path.join(scratch, n) for n in ("facts", "labels", "out", "ckpt"))

    def deliver(days, label_days):
        spark.createDataFrame([(d, at(d), None, 1) for d in days], FACT).write.mode("append").parquet(facts)
        spark.createDataFrame([(d, True, None, at(d, 5)) for d in label_days], LABEL).write.mode("append").parquet(labels)
        SM.fraud_label_join(spark, facts, labels, out, ckpt).awaitTermination()

    deliver([300, 200], [300, 10])
    deliver([10, 20], [200])
    deliver([], [20])
    pairs = [(r.transaction_id, r.minutes_to_flag) for r in spark.read.parquet(out).collect()]
    assert sorted(pairs) == [(10, 300), (20, 300), (200, 300), (300, 300)]


def test_a_failed_merge_leaves_the_fact(spark, sf0001, scratch, monkeypatch):
    raw = jobs.ExtractTables(spark, sf0001).raw("bank_transactions")
    W.incremental_fact_merge(spark, raw, scratch)
    store = TableStore(spark, scratch)
    version, rows = store.current_version("fact_transactions"), store.read("fact_transactions").count()
    assert version == 1
    # A made-up bad date in the batch.
    bad = raw.withColumn("transaction_at", F.lit("not a time"))
    with pytest.raises(Exception):
        W.incremental_fact_merge(spark, bad, scratch)
    assert store.current_version("fact_transactions") == version
    assert store.read("fact_transactions").count() == rows


def test_unreadable_extracts_leave_the_other_tables(spark, sf0001, scratch):
    source = os.path.join(scratch, "source")
    os.makedirs(source)
    for name in os.listdir(sf0001):
        if name not in ("branches.parquet", "channels.parquet"):
            os.symlink(os.path.join(sf0001, name), os.path.join(source, name))
    # A branch extract with none of the expected columns, made up for the test; channels are missing.
    spark.range(3).withColumnRenamed("id", "unknown").write.parquet(os.path.join(source, "branches.parquet"))
    rows = {r.table_name: r for r in jobs.load_warehouse(spark, source, os.path.join(scratch, "wh")).collect()}
    assert len(rows) == 9
    assert {t for t, r in rows.items() if r.rows_loaded is None} == {"dim_branches", "dim_channels"}


def test_single_loads_publish_and_keep_the_old_table(spark, sf0001):
    loaded = jobs.load_dim_branches(spark, sf0001)
    assert "/v0" in loaded.inputFiles()[0]
    assert "/v0" in jobs.mart_transaction_analytics(spark, sf0001).inputFiles()[0]


def test_duplicates_compare_every_column(spark):
    rows = spark.createDataFrame([("a", "x", 1), ("a", "x", 2), ("b", "y", 3), ("c", "z", 4), ("c", "z", 4)],
                                 "TransactionID string, note string, line_no long")
    got = {r.key_value: (r.copies, r.versions) for r in Q.duplicate_keys(rows, "trx_feed", "TransactionID").collect()}
    assert got == {"a": (2, 2), "c": (2, 1)}


def test_work_folders_are_the_same_in_every_session():
    session = SimpleNamespace(conf={"spark.checkpoint.dir": "hdfs:///shared/"})
    assert job_dir(session, "streams/x") == "hdfs:///shared/ledgerwork/streams/x"
