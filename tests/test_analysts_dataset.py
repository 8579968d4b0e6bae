"""The analysts' copy, the generated dataset and activity before fraud. All rows built here are made up for the tests."""

import hashlib
import hmac
import random
import re

import pytest
from pyspark.sql import functions as F

import oracle
from ledgerwork import jobs
from ledgerwork.operators.timeline import preceding_values
from ledgerwork.plans import analysts as AN
from ledgerwork.plans import investigations as I
from ledgerwork.sources.tablestore import TableStore
from ledgerwork.tables import ExtractTables


def test_preceding_values_with_a_hot_key(spark):
    rng = random.Random(6)
    rows = [(1 if k % 4 else rng.randint(2, 30), rng.randint(0, 50), k, f"s{k}") for k in range(600)]
    got = preceding_values(spark.createDataFrame(rows, "key int, time int, id int, step string"), "key", ["time", "id"], "step", 5, "run")
    for r in got.collect():
        before = sorted((t, i, s) for key, t, i, s in rows if key == r.key and (t, i) < (r.time, r.id))
        assert r.run == [s for _, _, s in before[-5:]]


def test_preceding_values_drop_missing_keys_and_place_all_rows_once(spark):
    rows = spark.createDataFrame([(None, 1, 1, "a"), (1, 2, 2, "b"), (1, None, 3, "c"), (1, 2, 4, "d")], "key int, time int, id int, step string")
    found = preceding_values(rows, "key", ["time", "id"], "step", 2, "run")
    assert len(re.findall(r"Window \[collect_list\(step#", found._jdf.queryExecution().executedPlan().toString())) == 1
    assert {r.id: r.run for r in found.collect()} == {3: [], 2: ["c"], 4: ["c", "b"]}
    assert preceding_values(rows.where("false"), "key", ["time", "id"], "step", 2, "run").collect() == []


def test_activity_before_fraud_equals_its_statement(spark, sf001):
    rows = jobs.activity_before_fraud(spark, sf001)
    oracle.assert_same(rows, sf001, I.ACTIVITY_BEFORE_FRAUD_SQL)
    assert rows.count() > 0


def test_activity_before_fraud_without_fraud(spark, sf0001):
    t = ExtractTables(spark, sf0001)
    assert I.activity_before_fraud(t.fact, t.fraud_labels.where("false")).count() == 0
    assert I.activity_before_fraud(t.fact.where("false"), t.fraud_labels).count() == 0


@pytest.mark.parametrize("secret", ["made-up secret", "long made-up secret " * 9])
def test_tokens_are_keyed_digests(spark, secret):
    keys = AN.token_keys(spark, secret)
    found = spark.createDataFrame([(1,), (None,), (-7,)], "id long").select("id", AN.token("customer", F.col("id"), keys).alias("token"))
    assert {r.id: r.token for r in found.collect()} == {
        None: None, **{k: hmac.new(secret.encode(), f"customer:{k}".encode(), hashlib.sha256).hexdigest() for k in (1, -7)}}
    plan = found._jdf.queryExecution().toString()
    inner = keys.first()["inner"]
    assert secret not in plan and inner.hex().upper() not in plan.upper() and str(inner) not in plan


def test_an_empty_secret_is_refused(spark, sf0001):
    with pytest.raises(ValueError):
        jobs.publish_analyst_copy(spark, sf0001, secret="")


def test_analyst_copy_joins_and_adds_up_like_the_original(spark, sf0001, scratch):
    fact = jobs.publish_analyst_copy(spark, sf0001, scratch, "made-up secret")
    t = ExtractTables(spark, sf0001)
    folder = TableStore(spark, scratch).current_path(AN.COPIES)
    customers, accounts, labels = (spark.read.parquet(f"{folder}/{name}") for name in ("dim_customers", "dim_accounts", "dim_fraud_labels"))
    for df in (fact, customers, accounts, labels):
        assert not {"customer_id", "account_id", "birth_date", *AN.LEFT_OUT} & set(df.columns)
    assert [d.count() for d in (fact, customers, accounts, labels)] == [
        d.count() for d in (t.fact, t.customers, t.accounts, t.fraud_labels)]

    def totals(fact, accounts, customers, account, customer):
        rows = (fact.drop(customer).join(accounts.select(account, customer), account).join(customers.select(customer, "segment"), customer)
                .groupBy(customer, "segment").agg(F.count("*"), F.sum("amount")).collect())
        return sorted(tuple(r)[1:] for r in rows)

    assert totals(fact, accounts, customers, "account_token", "customer_token") == totals(
        t.fact, t.accounts, t.customers, "account_id", "customer_id")
    again = jobs.publish_analyst_copy(spark, sf0001, scratch, "made-up secret")
    other = jobs.publish_analyst_copy(spark, sf0001, scratch, "another made-up secret")
    tokens = fact.select("account_token").dropna().distinct()
    assert tokens.exceptAll(again.select("account_token").dropna().distinct()).count() == 0
    assert tokens.join(other, "account_token").count() == 0


def test_a_kept_secret_gives_the_same_tokens_in_every_run(spark, scratch):
    assert AN.kept_keys(spark, scratch).first() == AN.kept_keys(spark, scratch).first()


def test_generated_dataset_fits_together(spark, sf0001, scratch):
    runs = [sorted(map(tuple, jobs.generate_dataset(spark, sf0001, scratch, n=60, seed=5).collect())) for _ in range(2)]
    assert runs[0] == runs[1]
    written = dict(runs[0])
    assert set(written) == {f"{name}.csv" for name in (
        "branches", "channels", "dim_date", "customers", "accounts", "transactions", "fraud_labels")}
    assert written["customers.csv"] == 60 and written["transactions.csv"] == 1500

    def ids(name, *columns):
        store = TableStore(spark, scratch)
        rows = spark.read.csv(store.current_path(f"{name}.csv"), header=True, multiLine=True, escape='"')
        assert rows.count() == written[f"{name}.csv"]
        return [{r[0] for r in rows.select(c).collect()} for c in columns]

    (branches,), (channels,) = ids("branches", "branch_id"), ids("channels", "channel_id")
    customers, homes = ids("customers", "customer_id", "branch_id")
    accounts, owners = ids("accounts", "account_id", "customer_id")
    transactions, used, payers, places, ways = ids(
        "transactions", "transaction_id", "account_id", "customer_id", "branch_id", "channel_id")
    (labelled,) = ids("fraud_labels", "transaction_id")
    assert homes | places <= branches and ways <= channels and owners | payers <= customers
    assert used <= accounts and labelled <= transactions
