"""Customer history, reports over time, report publishing and CSV extracts on small made-up rows."""

import datetime as dt
import random
from decimal import Decimal

import pytest

from ledgerwork import jobs
from ledgerwork.plans import checks, trends
from ledgerwork.plans.history import customer_history
from ledgerwork.plans.warehouse import publish_reports
from ledgerwork.sources import specs
from ledgerwork.sources.extracts import read_extract
from ledgerwork.sources.tablestore import TableStore

D = dt.date


def test_history_matches_walking_the_snapshots(spark):
    rng = random.Random(5)
    dates = [D(2024, m, 1) for m in (1, 4, 7, 10)]
    seen = {(k, d): rng.choice(["A", "B", None]) for k in range(40) for d in dates
            if rng.random() < 0.8}
    want = set()
    for k in range(40):
        start = None
        for i, d in enumerate(dates):
            if (k, d) in seen and start is None:
                start = d
            after = dates[i + 1] if i + 1 < len(dates) else None
            if start and (after is None or (k, after) not in seen or seen[k, after] != seen[k, d]):
                want.add((k, seen[k, d], start, after))
                start = None
    rows = spark.createDataFrame([(k, c, d) for (k, d), c in seen.items()],
                                 "customer_id long, city string, snapshot_date date")
    got = customer_history(rows, "customer_id", ["city"]).collect()
    assert {(r[0], r["city"], r["valid_from"], r["valid_to"]) for r in got} == want
    assert len(got) == len(want)


def test_value_counts_under_the_segment_of_the_day(spark):
    fact = spark.createDataFrame(
        [(1, "SUCCESS", D(2024, 3, 30), Decimal(5)), (1, "SUCCESS", D(2024, 4, 1), Decimal(7)),
         (1, "FAILED", D(2024, 4, 1), Decimal(9)), (9, "SUCCESS", D(2024, 4, 2), None),
         (1, "SUCCESS", D(2023, 12, 31), Decimal(1))],
        "account_id long, status string, transaction_date date, amount decimal(18,2)")
    accounts = spark.createDataFrame([(1, 50)], "account_id long, customer_id long")
    history = spark.createDataFrame(
        [(50, "RETAIL", D(2024, 1, 1), D(2024, 4, 1)), (50, "VIP", D(2024, 4, 1), None)],
        "customer_id long, segment string, valid_from date, valid_to date")
    got = trends.monthly_value_by_segment_at_time(fact, accounts, history).collect()
    assert {tuple(r) for r in got} == {
        (D(2023, 12, 1), None, 1, Decimal(1)), (D(2024, 3, 1), "RETAIL", 1, Decimal(5)),
        (D(2024, 4, 1), "VIP", 1, Decimal(7)), (D(2024, 4, 1), None, 1, None)}


def test_interest_stops_before_the_close_date(spark):
    balances = spark.createDataFrame(
        [(1, D(2024, 1, 30), Decimal(100)), (1, D(2024, 2, 2), None), (2, D(2024, 2, 1), Decimal(5))],
        "account_id long, transaction_date date, closing_balance decimal(18,2)")
    accounts = spark.createDataFrame(
        [(1, D(2024, 2, 4), Decimal("3.65")), (2, D(2024, 2, 1), None)],
        "account_id long, close_date date, interest_rate decimal(5,2)")
    got = trends.account_interest_accrual(balances, accounts, "2024-12-31").collect()
    assert {tuple(r) for r in got} == {
        (1, D(2024, 1, 1), 2, Decimal(100), Decimal("0.02")),
        (1, D(2024, 2, 1), 3, Decimal(100), Decimal("0.03"))}


def test_forecast_beats_repeating_the_last_week(spark, data_root):
    fact = jobs.load_fact_transactions(spark, f"{data_root}/sf0.1")
    errors = trends.forecast_errors(trends.branch_volume_forecast(fact), fact).first()
    assert errors["forecast_error"] <= errors["repeat_error"]


def test_empty_tables_still_profile_every_column(spark):
    empty = spark.createDataFrame([], "a string, b long")
    assert {tuple(r) for r in checks.profile_columns(empty, "t").collect()} == {
        ("t", "a", 0, 0, 0, 0, None), ("t", "b", 0, 0, 0, 0, None)}


def test_profile_counts_one_column_at_a_time(spark, monkeypatch):
    # Made-up rows with a repeated row, missing texts, blanks and tokens.
    rows = [(1, "x", "NA", 1.5, None), (1, "x", "NA", 1.5, None), (2, "X", "", None, None), (None, None, "long", 0.0, None)]
    table = spark.createDataFrame(rows, "id long, a string, `b c` string, d double, e string")
    grouped, group = [], type(table).groupBy
    monkeypatch.setattr(type(table), "groupBy", lambda df, *by: grouped.append(len(by)) or group(df, *by))
    assert {tuple(r) for r in checks.profile_columns(table, "t").collect()} == {
        ("t", "id", 4, 1, 0, 2, None), ("t", "a", 4, 1, 0, 2, 1), ("t", "b c", 4, 0, 3, 3, 4),
        ("t", "d", 4, 1, 0, 2, None), ("t", "e", 4, 4, 0, 0, None)}
    assert grouped.count(1) == len(table.columns)


def test_failed_report_keeps_its_table_and_the_others_are_written(spark, scratch):
    store = TableStore(spark, scratch)
    publish_reports(store, {"a": lambda: spark.range(3), "b": lambda: spark.range(2)})

    def broken():
        raise RuntimeError("made up for the test")

    again = publish_reports(store, {"a": broken, "b": lambda: spark.range(5)})
    assert {tuple(r) for r in again.collect()} == {("a", None), ("b", 5)}
    assert store.read("a").count() == 3
    assert store.read("b").count() == 5


@pytest.mark.parametrize("multi_line", [True, False])
def test_csv_extract_keeps_blanks_zeros_and_file_order(spark, scratch, multi_line):
    # Two made-up feed files; the first has a missing and a blank account.
    folder = f"{scratch}/trx_feed.csv"
    import os
    os.makedirs(folder)
    with open(f"{folder}/part-0.csv", "w") as f:
        f.write('TransactionID,AccountID\n007,\n008,""\n')
    with open(f"{folder}/part-1.csv", "w") as f:
        f.write("TransactionID,AccountID\n" + "".join(f"{i},later\n" for i in range(500)))
        f.write('007,"a ""quoted"", value"\n')
    rows = read_extract(spark, scratch, specs.TRX_FEED, "csv", multi_line).orderBy("line_no").collect()
    assert [(r[0], r[1]) for r in rows[:3]] == [("007", None), ("008", ""), ("0", "later")]
    assert (rows[-1][0], rows[-1][1]) == ("007", 'a "quoted", value')
