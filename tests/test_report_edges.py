"""Report semantics on hand-built rows: ties, NULL totals, shares, bursts, growth."""

import datetime as dt
from decimal import Decimal

import builders_of_rows as B
from ledgerwork.plans import loads as L
from ledgerwork.plans import reports as R

AT = dt.datetime(2026, 1, 1)


def fact(spark, rows):
    return L.fact_transactions(B.transactions(spark, rows), AT)


def test_top_customers_ties_keep_lowest_ids_all_rank_one(spark):
    rows = [{"transaction_id": i, "account_id": i, "amount": Decimal("5.00")} for i in range(1, 12)]
    accts = L.dim_accounts(B.accounts(spark, [{"account_id": i, "customer_id": i}
                                              for i in range(1, 12)]), dt.date(2026, 1, 1), AT)
    custs = L.dim_customers(B.customers(spark, [{"customer_id": i} for i in range(1, 12)]),
                            dt.date(2026, 1, 1), AT)
    out = R.top_customers_by_value(fact(spark, rows), accts, custs).collect()
    assert [r["customer_id"] for r in out] == list(range(1, 11))
    assert {r["rank_by_value"] for r in out} == {1}


def test_fact_customer_is_ignored_for_the_account_owner(spark):
    rows = [{"transaction_id": 1, "account_id": 7, "customer_id": 99, "amount": Decimal("3.00")}]
    accts = L.dim_accounts(B.accounts(spark, [{"account_id": 7, "customer_id": 5}]), None, AT)
    custs = L.dim_customers(B.customers(spark, [{"customer_id": 5}, {"customer_id": 99}]), None, AT)
    out = R.top_customers_by_value(fact(spark, rows), accts, custs).collect()
    assert [(r["customer_id"], r["total_transaction_value"]) for r in out] == [(5, Decimal("3.00"))]


def test_top_branch_ties_and_null_totals(spark):
    rows = [{"transaction_id": 1, "branch_id": 1, "amount": Decimal("10.00")},
            {"transaction_id": 2, "branch_id": 2, "amount": Decimal("10.00")},
            {"transaction_id": 3, "branch_id": 3, "amount": Decimal("99.00")},
            {"transaction_id": 4, "branch_id": 4, "amount": None}]
    br = L.dim_branches(B.branches(spark, [
        {"branch_id": 1, "branch_name": "One", "region": "North"},
        {"branch_id": 2, "branch_name": "Two", "region": "North"},
        {"branch_id": 3, "branch_name": "Three", "region": "South"},
        {"branch_id": 4, "branch_name": "Four", "region": "South"}]), None, AT)
    out = [(r["region"], r["branch_name"]) for r in R.top_branch_per_region(fact(spark, rows), br).collect()]
    assert out[0] == ("South", "Four")
    assert sorted(out[1:]) == [("North", "One"), ("North", "Two")]


def test_channel_share_and_calendar_drop(spark):
    rows = [{"transaction_id": 1, "channel_id": 1, "transaction_date": "2024-05-02"}]
    rows += [{"transaction_id": 10 + i, "channel_id": 2, "transaction_date": "2024-05-03"}
             for i in range(31)]
    rows += [{"transaction_id": 99, "channel_id": 2, "transaction_date": "2022-12-31"}]
    ch = L.dim_channels(B.channels(spark, [{"channel_id": 1, "channel_name": "A"},
                                           {"channel_id": 2, "channel_name": "B"}]), AT)
    calendar = L.dim_date(spark, B.holidays(spark, []), "2024-01-01", "2024-12-31", AT)
    out = R.channel_monthly_share(fact(spark, rows), ch, calendar).collect()
    assert [(r["channel_name"], r["volume"], r["volume_share_percentage"]) for r in out] == [
        ("B", 31, Decimal("96.88")), ("A", 1, Decimal("3.13"))]


def test_failed_bursts_add_accounts_and_split_at_midnight(spark):
    rows, i = [], 0

    def add(acct, date, n):
        nonlocal i
        for _ in range(n):
            i += 1
            rows.append({"transaction_id": i, "account_id": acct, "transaction_date": date,
                         "status": "failed"})

    add(1, "2024-01-01", 4)                              # customer 1: four in a day
    add(2, "2024-01-01", 3), add(3, "2024-01-01", 2)      # customer 2: 3 + 2 on two accounts
    add(4, "2024-01-01", 3), add(4, "2024-01-02", 2)      # customer 3: split by midnight
    accts = L.dim_accounts(B.accounts(spark, [
        {"account_id": 1, "customer_id": 1}, {"account_id": 2, "customer_id": 2},
        {"account_id": 3, "customer_id": 2}, {"account_id": 4, "customer_id": 3}]), None, AT)
    custs = L.dim_customers(B.customers(spark, [{"customer_id": c} for c in (1, 2, 3)]), None, AT)
    out = R.failed_attempt_bursts(fact(spark, rows), accts, custs).collect()
    assert [(r["customer_id"], r["total_failed_attempts"]) for r in out] == [(2, 5)]


def test_growth_against_previous_row_of_the_grain(spark):
    amounts = {"2024-01-01": "100.00", "2024-01-02": "150.00", "2024-01-03": "0.00",
               "2024-01-05": "50.00"}
    rows = [{"transaction_id": i, "transaction_date": d, "amount": Decimal(a)}
            for i, (d, a) in enumerate(amounts.items())]
    mart = R.mart_transaction_analytics(fact(spark, rows))
    days = [r["growth_amount_pct"] for r in
            mart.where("period_type = 'DAY'").orderBy("period_start_date").collect()]
    assert days == [None, Decimal("50.00"), Decimal("-100.00"), None]
    report = [r["period_type"] for r in R.transaction_analytics_report(mart).collect()]
    assert report == ["DAY"] * 4 + ["WEEK"] + ["MONTH"]


def test_feed_load_counts(spark):
    from ledgerwork.sources import specs
    headers = [h for h in specs.TRX_FEED.renames if h != "IP Address"] + ["line_no"]
    # Made-up feed rows: ids 1, 1, NULL, NULL, 2 with different payloads.
    data = []
    for pos, tid in enumerate(["T1", "T1", None, None, "T2"], start=1):
        row = dict.fromkeys(headers)
        row.update(TransactionID=tid, TransactionAmount=str(pos), line_no=pos)
        data.append(tuple(row[h] for h in headers))
    ddl = ", ".join(f"`{h}` {'bigint' if h == 'line_no' else 'string'}" for h in headers)
    raw = spark.createDataFrame(data, ddl)
    m = L.trx_sample_metrics(raw).first()
    assert (m["rows_extracted"], m["duplicates_removed"], m["rows_loaded"]) == (5, 2, 2)
    loaded = {r["transaction_id"]: r["transaction_amount"] for r in L.trx_sample(raw, AT).collect()}
    assert loaded == {"T1": Decimal("1.00"), "T2": Decimal("5.00")}
