"""Stand-in builders, models, history and anomaly scores: invariants, not fixed rows."""

import datetime as dt
from pyspark.sql import functions as F
from ledgerwork.plans import feed as FD
from ledgerwork.plans.history import customer_history
from ledgerwork.tables import ExtractTables


def sorted_rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_history_closes_changed_and_missing_customers(spark):
    # Two made-up snapshots: customer 1 moves, 2 stays, 3 leaves, 4 arrives.
    d1, d2 = dt.date(2024, 1, 1), dt.date(2025, 1, 1)
    snaps = spark.createDataFrame([
        (1, "North", d1), (2, "South", d1), (3, "East", d1),
        (1, "West", d2), (2, "South", d2), (4, "North", d2)],
        "customer_id long, city string, snapshot_date date")
    h = customer_history(snaps, "customer_id", ["city"])
    got = sorted((r["customer_id"], r["city"], r["valid_from"], r["valid_to"], r["is_current"])
                 for r in h.collect())
    assert got == [(1, "North", d1, d2, False), (1, "West", d2, None, True),
                   (2, "South", d1, None, True), (3, "East", d1, d2, False),
                   (4, "North", d2, None, True)]


def test_anomaly_scores_rank_an_outlier_first(spark):
    from decimal import Decimal
    # Made-up feed rows: one account with steady amounts and one huge outlier.
    rows = [(f"T{i}", "A1", Decimal("10.00") + i % 3, "D1", 2 if i == 30 else 1, 60)
            for i in range(30)]
    rows.append(("T99", "A1", Decimal("5000.00"), "D1", 1, 60))
    df = spark.createDataFrame(rows, "transaction_id string, account_id string, "
                               "transaction_amount decimal(18,2), device_id string, "
                               "login_attempts smallint, transaction_duration int")
    out = FD.feed_anomaly_scores(df).orderBy(F.col("anomaly_score").desc()).collect()
    assert out[0]["transaction_id"] == "T99"
    assert all(0 <= r["anomaly_score"] < 1 for r in out)


def shares(df, col):
    counts = {r[0]: r[1] for r in df.groupBy(col).count().collect()}
    total = sum(counts.values())
    return {k: 100.0 * v / total for k, v in counts.items()}
