"""Approximate and sampled jobs against exact answers computed here."""

import math
from collections import Counter, defaultdict

from ledgerwork import jobs
from ledgerwork.plans import risk as K
from ledgerwork.tables import ExtractTables


def test_quantiles_within_one_percent_of_positions(spark, sf001):
    fact = ExtractTables(spark, sf001).fact
    amounts = defaultdict(list)
    for r in fact.select("transaction_type", "amount").collect():
        if r[1] is not None:
            amounts[r[0]].append(r[1])
    out = {r["transaction_type"]: r for r in jobs.approx_amount_quantiles_by_type(spark, sf001).collect()}
    assert set(out) == set(amounts)
    for t, vals in amounts.items():
        vals.sort()
        n = len(vals)
        assert out[t]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            exact = math.ceil(q * n)
            got = out[t][col]
            positions = [i + 1 for i, v in enumerate(vals) if v == got]
            assert positions, f"{t} {col} {got} is not an amount of the group"
            assert min(abs(p - exact) for p in positions) <= 0.01 * n + 1e-9 or \
                positions[0] <= exact <= positions[-1]


def test_distinct_customer_estimates(spark, sf001):
    fact = ExtractTables(spark, sf001).fact
    exact = defaultdict(set)
    for r in fact.select("branch_id", "transaction_date", "customer_id").collect():
        if None not in (r[0], r[1], r[2]):
            exact[(r[0], r[1].replace(day=1))].add(r[2])
    got = {(r[0], r[1]): r[2] for r in jobs.approx_distinct_customers_by_branch_month(spark, sf001).collect()}
    assert set(got) == set(exact)
    for k, ids in exact.items():
        n = len(ids)
        assert abs(got[k] - n) <= (2 if n < 40 else 0.05 * n)


def test_heavy_hitters_are_exact_and_complete(spark, sf001):
    fact = ExtractTables(spark, sf001).fact
    ids = [r[0] for r in fact.select("account_id").collect()]
    n = len(ids)
    counts = Counter(i for i in ids if i is not None)
    want = {a for a, c in counts.items() if c >= 0.01 * n}
    out = {r["account_id"]: r for r in jobs.heavy_hitter_accounts(spark, sf001).collect()}
    assert set(out) == want
    for a, r in out.items():
        assert r["approx_transactions"] == counts[a]
        assert abs(r["share_pct"] - 100 * counts[a] / n) < 1e-9


def test_stratified_sample_bounds_and_partition_independence(spark, sf001):
    fact = ExtractTables(spark, sf001).fact
    a = sorted(tuple(r) for r in K.stratified_sample_transactions(fact, seed=11).collect())
    b = sorted(tuple(r) for r in K.stratified_sample_transactions(fact.repartition(7), seed=11).collect())
    assert a == b
    sizes = Counter(r[0] for r in fact.select("status").collect())
    kept = Counter(r[3] for r in a)
    for status, m in sizes.items():
        f = K.DEFAULT_FRACTIONS.get(status, 0.0)
        assert abs(kept[status] - m * f) <= 4 * math.sqrt(m * f * (1 - f)) + 1
