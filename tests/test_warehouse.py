"""Publishing, failed loads, reruns, CSV round trips, merges and streaming restarts."""

import datetime as dt
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

import builders_of_rows as B
from ledgerwork import jobs
from ledgerwork.plans import loads as L
from ledgerwork.plans import warehouse as W
from ledgerwork.sources.jdbc import MissingSetting, check_settings
from ledgerwork.sources.tablestore import TableStore
from ledgerwork.streaming import ingest as SI

AT = dt.datetime(2026, 1, 1)


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_failed_strict_date_keeps_previous_table(spark, scratch):
    store = TableStore(spark, scratch)
    good = B.transactions(spark, [{"transaction_id": 1}, {"transaction_id": 2}])
    store.publish("fact_transactions", L.fact_transactions(good, AT),
                  W.check_key(spark, "transaction_id"))
    before = rows_of(store.read("fact_transactions"))
    bad = B.transactions(spark, [{"transaction_id": 3, "transaction_date": "2023-02-30"}])
    with pytest.raises(Exception):
        store.publish("fact_transactions", L.fact_transactions(bad, AT),
                      W.check_key(spark, "transaction_id"))
    assert rows_of(store.read("fact_transactions")) == before


def test_repeated_key_is_not_published(spark, scratch):
    store = TableStore(spark, scratch)
    dup = spark.createDataFrame([(1, "a"), (1, "b")], "transaction_id long, x string")
    with pytest.raises(W.ConstraintError):
        store.publish("t", dup, W.check_key(spark, "transaction_id"))
    assert store.current_version("t") is None


def test_load_warehouse_rerun_gives_same_tables(spark, sf0001, scratch):
    first = rows_of(W.load_warehouse(spark, sf0001, scratch).metrics)
    tables = {t: rows_of(TableStore(spark, scratch).read(t).drop("etl_loaded_at"))
              for t, _, _ in W.WAREHOUSE_TABLES}
    again = W.load_warehouse(spark, sf0001, scratch)
    assert not again.failures
    assert rows_of(again.metrics) == first
    for t in tables:
        assert rows_of(TableStore(spark, scratch).read(t).drop("etl_loaded_at")) == tables[t]


def test_load_warehouse_keeps_a_failed_table_and_publishes_others(spark, sf0001, scratch):
    W.load_warehouse(spark, sf0001, scratch)
    before = TableStore(spark, scratch).current_version("dim_branches")
    broken = tempfile.mkdtemp(prefix="ledgerwork-broken-")
    for name in os.listdir(sf0001):
        if name != "branches.parquet":
            os.symlink(os.path.join(sf0001, name), os.path.join(broken, name))
    # A branch extract whose opening date is not a date: made up for the test.
    B.branches(spark, [{"branch_id": 1, "branch_name": "X", "region": "R",
                        "open_date": "not-a-date"}]).write.parquet(
        os.path.join(broken, "branches.parquet"))
    result = W.load_warehouse(spark, broken, scratch)
    assert set(result.failures) == {"dim_branches"}
    assert TableStore(spark, scratch).current_version("dim_branches") == before
    assert TableStore(spark, scratch).current_version("dim_customers") == 2


def test_csv_export_round_trip(spark, sf0001, scratch):
    t = jobs.ExtractTables(spark, sf0001)
    counts = W.export_csv(spark, {"dim_customers": t.customers}, scratch)
    assert counts.first()["rows_written"] == t.customers.count()
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in t.customers.schema)
    back = W.read_csv_export(spark, scratch, "dim_customers", schema.replace("boolean", "string"))
    back = back.withColumn("is_active", F.col("is_active") == "True")
    assert rows_of(back) == rows_of(t.customers)


def test_incremental_merge_twice_changes_nothing(spark, sf0001, scratch):
    raw = jobs.ExtractTables(spark, sf0001).raw("bank_transactions")
    once = rows_of(W.incremental_fact_merge(spark, raw, scratch))
    store = TableStore(spark, scratch)
    batch = L.fact_transactions(raw.where(
        ~F.coalesce(F.to_date("transaction_date") < F.lit(dt.date(2025, 7, 1)), F.lit(False))), AT)
    merged = W.merge_fact(store.read("fact_transactions"), batch)
    assert rows_of(merged) == once


def test_stream_ingest_restart_writes_each_id_once(spark, sf0001, scratch):
    sink, ckpt = os.path.join(scratch, "fact"), os.path.join(scratch, "ckpt")
    SI.ingest_facts(spark, sf0001, sink, ckpt).awaitTermination()
    first = rows_of(spark.read.parquet(sink))
    SI.ingest_facts(spark, sf0001, sink, ckpt).awaitTermination()
    assert rows_of(spark.read.parquet(sink)) == first
    # A lost checkpoint replays the extract; the sink still gets no id twice.
    shutil.rmtree(ckpt)
    SI.ingest_facts(spark, sf0001, sink, ckpt).awaitTermination()
    again = spark.read.parquet(sink)
    assert again.count() == again.select("transaction_id").distinct().count() == len(first)


def test_jdbc_settings_fail_early_with_the_missing_name():
    # Connection values made up for the test; nothing connects.
    with pytest.raises(MissingSetting, match="password"):
        check_settings({"url": "jdbc:postgresql://db.invalid/x", "user": "u", "password": "",
                        "database": "x", "host": "db.invalid"})


def test_csv_extracts_load_like_parquet(spark, sf0001, scratch):
    from ledgerwork.tables import ExtractTables
    for name in ("customers", "accounts", "bank_transactions"):
        (spark.read.parquet(os.path.join(sf0001, f"{name}.parquet"))
         .write.csv(os.path.join(scratch, f"{name}.csv"), header=True, escape='"',
                    ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False))
    csv, pq = ExtractTables(spark, scratch, fmt="csv"), ExtractTables(spark, sf0001)
    assert rows_of(csv.customers) == rows_of(pq.customers)
    assert rows_of(csv.fact) == rows_of(pq.fact)
    # Blank close dates arrive as NULL from CSV and as '' from Parquet: both load as NULL.
    assert rows_of(csv.accounts) == rows_of(pq.accounts)


def test_overlong_text_is_not_published(spark, scratch):
    store = TableStore(spark, scratch)
    # A made-up branch code longer than its 20-character column.
    rows = spark.createDataFrame([(1, "B" * 21)], "branch_id long, branch_code string")
    with pytest.raises(W.ConstraintError, match="branch_code"):
        store.publish("dim_branches", rows,
                      W.check_key(spark, "branch_id", text_limits={"branch_code": 20}))
    assert store.current_version("dim_branches") is None


def _split_extract(spark, source, folder):
    """Copy an extract folder with the transactions as a directory of two files."""
    for name in os.listdir(source):
        if name != "bank_transactions.parquet":
            os.symlink(os.path.join(source, name), os.path.join(folder, name))
    tx = spark.read.parquet(os.path.join(source, "bank_transactions.parquet"))
    first = tx.where(F.coalesce(F.col("transaction_id"), F.lit(0)) % 2 == 0)
    second = tx.where(F.coalesce(F.col("transaction_id"), F.lit(0)) % 2 == 1)
    return first, second


def test_streams_resume_after_a_stop(spark, sf0001, scratch):
    from ledgerwork.plans import reports as R
    from ledgerwork.streaming import monitors as SM
    from ledgerwork.tables import ExtractTables
    src = os.path.join(scratch, "extracts")
    os.makedirs(src)
    first, second = _split_extract(spark, sf0001, src)
    txdir = os.path.join(src, "bank_transactions.parquet")
    first.coalesce(1).write.mode("append").parquet(txdir)
    fact_sink, root = os.path.join(scratch, "fact"), os.path.join(scratch, "out")
    ck = os.path.join(scratch, "ck")
    t = ExtractTables(spark, sf0001)

    def run_all():
        SI.ingest_facts(spark, src, fact_sink, f"{ck}/ingest").awaitTermination()
        SM.daily_channel_totals(spark, fact_sink, root, f"{ck}/totals").awaitTermination()
        SM.failed_bursts(spark, fact_sink, t.accounts, t.customers, root,
                         f"{ck}/bursts").awaitTermination()

    run_all()
    # The second file arrives after the stop; the streams resume from their state.
    second.coalesce(1).write.mode("append").parquet(txdir)
    run_all()
    store = TableStore(spark, root)
    want_totals = (t.fact.groupBy("transaction_date", "channel_id")
                   .agg(F.count(F.lit(1)), F.sum("amount").cast("decimal(38,2)"),
                        F.count_if(F.col("status") == "SUCCESS")))
    assert rows_of(store.read("daily_channel_totals")) == rows_of(want_totals)
    want_bursts = R.failed_attempt_bursts(t.fact, t.accounts, t.customers)
    got = store.read("failed_bursts").select(*want_bursts.columns)
    assert rows_of(got) == rows_of(want_bursts)
    assert spark.read.parquet(fact_sink).count() == t.fact.count()


def test_hourly_counts_close_hours_behind_the_watermark(spark, sf0001, scratch):
    from ledgerwork.streaming import monitors as SM
    from ledgerwork.tables import ExtractTables
    fact_sink, out, ck = (os.path.join(scratch, x) for x in ("fact", "hourly", "ck"))
    SI.ingest_facts(spark, sf0001, fact_sink, f"{ck}/ingest").awaitTermination()
    SM.hourly_counts(spark, fact_sink, out, f"{ck}/hourly", lateness="2 hours").awaitTermination()
    got = rows_of(spark.read.parquet(out).select("hour_start", "channel_id", "transactions"))
    fact = ExtractTables(spark, sf0001).fact.where(F.col("transaction_at").isNotNull())
    newest = fact.agg(F.max("transaction_at")).first()[0]
    hour = F.date_trunc("hour", F.col("transaction_at")).cast("timestamp_ntz")
    closed_before = newest - dt.timedelta(hours=2)
    want = (fact.groupBy(hour.alias("hour_start"), "channel_id").agg(F.count(F.lit(1)))
            .where(F.col("hour_start") + F.expr("INTERVAL 1 HOUR") <= F.lit(closed_before)))
    assert got == rows_of(want)


def test_text_limits_can_refuse_a_table(spark, sf0001, scratch):
    result = W.load_warehouse(spark, sf0001, scratch, enforce_text_limits=True)
    # Some reference numbers in the sample extract run past their 100 characters.
    assert "fact_transactions" in result.failures
    assert TableStore(spark, scratch).current_version("fact_transactions") is None
    assert TableStore(spark, scratch).current_version("dim_customers") == 1


def test_jdbc_export_job_fails_before_reading(spark):
    # Connection values made up for the test; the folder does not exist either,
    # so the job must fail on the setting before touching any data.
    with pytest.raises(MissingSetting, match="host"):
        jobs.export_trx_sample_jdbc(spark, "/nonexistent/extracts",
                                    {"url": "jdbc:postgresql://db.invalid/x", "user": "u",
                                     "password": "p", "database": "x"})
