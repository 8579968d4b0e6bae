"""Data-quality checks on raw extracts and on the loaded warehouse."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwork.functions import rules as R
from ledgerwork.plans import loads as L
from ledgerwork.plans.sqltext import staged as staged_sql
from ledgerwork.settings import NA_TOKENS
from ledgerwork.plans.sqltext import with_loaded
from ledgerwork.sources import specs
from ledgerwork.sources.specs import ExtractSpec

# Key column of each raw extract, as delivered.
RAW_KEYS = (
    ("customers", "customer_id"),
    ("accounts", "account_id"),
    ("bank_transactions", "transaction_id"),
    ("fraud_labels", "transaction_id"),
    ("churn_records", "CustomerId"),
    ("trx_feed", "TransactionID"),
)


def duplicate_keys(raw: DataFrame, table_name: str, key: str) -> DataFrame:
    """Keys present in two or more rows, with copies and distinct whole-row versions.

    Whole rows are compared on every column with NULLs equal (a
    grouping compares NULLs as equal). Both aggregations are partial, so a
    key repeated many times costs one row per version in the shuffle.
    """
    k = F.col(f"`{key}`")
    rows = raw.where(k.isNotNull())
    versions = rows.groupBy(*[F.col(f"`{c}`") for c in raw.columns]).agg(F.count(F.lit(1)).alias("_n"))
    per_key = (versions.groupBy(k.alias("_k"))
               .agg(F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("versions")))
    return (per_key.where(F.col("copies") >= 2)
            .select(F.lit(table_name).alias("table_name"),
                    F.col("_k").cast("string").alias("key_value"),
                    F.col("copies").cast("bigint"), F.col("versions").cast("bigint")))


def duplicate_key_report(raw_tables: dict[str, DataFrame]) -> DataFrame:
    parts = [duplicate_keys(raw_tables[t], t, k) for t, k in RAW_KEYS if t in raw_tables]
    return reduce(DataFrame.unionByName, parts)


def orphan_fact_references(fact: DataFrame, accounts: DataFrame, branches: DataFrame,
                           channels: DataFrame, calendar: DataFrame) -> DataFrame:
    """Fact references that are NULL or match no dimension row, one row each.

    Left joins mark the matches, so the fact is read once and only missing
    references become rows.
    """
    refs = [
        ("account", "account_id", accounts.select("account_id"), F.col("account_id")),
        ("branch", "branch_id", branches.select("branch_id"), F.col("branch_id")),
        ("channel", "channel_id", channels.select("channel_id"), F.col("channel_id")),
        ("date", "transaction_date",
         calendar.select(F.col("full_date").alias("transaction_date")),
         F.date_format("transaction_date", "yyyy-MM-dd")),
    ]
    f = fact.select("transaction_id", *[col for _, col, _, _ in refs])
    for name, col, dim, _ in refs:
        f = f.join(dim.withColumn(f"_has_{name}", F.lit(True)), col, "left")
    missing = F.array_compact(F.array(*[
        F.when(F.col(f"_has_{name}").isNull(),
               F.struct(F.lit(name).alias("reference"), text.cast("string").alias("missing_value")))
        for name, _, _, text in refs]))
    return (f.select("transaction_id", F.explode(missing).alias("r"))
            .select("transaction_id", "r.reference", "r.missing_value"))


def account_owner_mismatches(fact: DataFrame, accounts: DataFrame) -> DataFrame:
    a = accounts.select("account_id", F.col("customer_id").alias("account_customer_id"))
    j = fact.select("transaction_id", "account_id",
                    F.col("customer_id").alias("fact_customer_id")).join(a, "account_id")
    return (j.where(~F.col("fact_customer_id").eqNullSafe(F.col("account_customer_id")))
             .select("transaction_id", "account_id", "fact_customer_id", "account_customer_id"))


def balance_reconciliation_exceptions(fact: DataFrame) -> DataFrame:
    expected = R.post_balance(F.col("balance_before"), F.col("amount"),
                              F.col("transaction_type")).cast("decimal(19,2)")
    return (fact.where(~F.col("is_balance_consistent"))
            .select("transaction_id", "account_id", "transaction_type", "amount",
                    "balance_before", "balance_after", expected.alias("expected_balance_after"))
            .withColumn("difference", (F.col("balance_after") - F.col("expected_balance_after"))
                        .cast("decimal(20,2)")))


def transactions_outside_account_life(fact: DataFrame, accounts: DataFrame) -> DataFrame:
    a = accounts.select("account_id", "open_date", "close_date")
    j = fact.select("transaction_id", "account_id", "transaction_date").join(a, "account_id")
    violation = (F.when(F.col("transaction_date") < F.col("open_date"), "BEFORE_OPEN")
                 .when(F.col("transaction_date") > F.col("close_date"), "AFTER_CLOSE"))
    return (j.withColumn("violation", violation).where(F.col("violation").isNotNull())
             .select("transaction_id", "account_id", "transaction_date", "open_date",
                     "close_date", "violation"))


def unmatched_fraud_labels(labels: DataFrame, fact: DataFrame) -> DataFrame:
    """Labels of unknown transactions; only facts that carry a label are compared."""
    labelled = fact.select("transaction_id").join(labels.select("transaction_id"),
                                                  "transaction_id", "left_semi")
    return (labels.join(labelled, "transaction_id", "left_anti")
            .select("transaction_id", "transaction_code", "is_fraud", "fraud_score", "flagged_at"))


# Magnitude at which a decimal(18,2) column overflows.
OVERFLOW_LIMIT = 10 ** 16


def constraint_violations(staged: DataFrame, spec: ExtractSpec,
                          numeric: tuple[str, ...] = ()) -> DataFrame:
    """Rows of a staged extract that the target table would reject, per column and rule.

    NULL_KEY and DUPLICATE_KEY (rows beyond the first per key) on the key;
    TOO_LONG on text over its length limit; OVERFLOW on numbers of absolute
    value 10^16 or more. Row rules are counted in one pass; duplicates take
    one aggregation of the key column.
    """
    key = spec.key
    row_rules = [(key, "NULL_KEY", F.col(key).isNull())]
    row_rules += [(c, "TOO_LONG", F.length(c) > n) for c, n in spec.text_limits.items()]
    row_rules += [(c, "OVERFLOW", F.abs(F.col(c)) >= F.lit(OVERFLOW_LIMIT)) for c in numeric]
    counts = staged.agg(*[F.count_if(cond).alias(f"{col}|{rule}") for col, rule, cond in row_rules])
    pairs = F.explode(F.array(*[
        F.struct(F.lit(col).alias("column_name"), F.lit(rule).alias("rule"),
                 F.col(f"`{col}|{rule}`").cast("bigint").alias("violating_rows"))
        for col, rule, _ in row_rules]))
    per_row = counts.select(pairs.alias("p")).select("p.*")
    dups = (staged.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
            .agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("violating_rows"))
            .select(F.lit(key).alias("column_name"), F.lit("DUPLICATE_KEY").alias("rule"),
                    "violating_rows"))
    return (per_row.unionByName(dups).where(F.col("violating_rows") > 0)
            .select(F.lit(spec.name).alias("table_name"), "column_name", "rule", "violating_rows"))


def transaction_constraint_violations(staged: DataFrame) -> DataFrame:
    return constraint_violations(staged, specs.TRANSACTIONS,
                                 ("amount", "balance_before", "balance_after"))


# The transaction extract with room for amounts that the fact cannot hold, so
# that they are counted instead of failing the cast.
WIDE_TRANSACTIONS = replace(specs.TRANSACTIONS, columns=tuple(
    (name, "decimal(38,2)" if typ.startswith("decimal") else typ)
    for name, typ in specs.TRANSACTIONS.columns))


PROFILE_COLUMNS = ("table_name string, column_name string, row_count bigint, null_count bigint, "
                   "token_count bigint, distinct_count bigint, max_length int")


def profile_columns(raw: DataFrame, table_name: str) -> DataFrame:
    """Missing values, distinct values and text lengths of every column as delivered.

    Values are counted before the shuffle, so a very common value is one row a
    task, and everything reported follows from the counts of distinct values.
    Columns are counted one after another: a task holds the distinct values of
    one column only, and a column store reads each column once.
    """
    rows = []
    for column, kind in raw.dtypes:
        values = (raw.groupBy(F.col(f"`{column}`").cast("string").alias("value"))
                  .agg(F.count(F.lit(1)).alias("n")))
        is_text = F.lit(kind == "string")
        found = values.agg(
            F.sum("n").alias("row_count"),
            F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("null_count"),
            F.sum(F.when(is_text & F.col("value").isin(*NA_TOKENS), F.col("n"))).alias("token_count"),
            F.count("value").alias("distinct_count"),
            F.max(F.when(is_text, F.length("value"))).alias("max_length")).first()
        # The sums over an empty table are NULL.
        rows.append((table_name, column, found.row_count or 0, found.null_count or 0, found.token_count or 0,
                     found.distinct_count, found.max_length))
    return raw.sparkSession.createDataFrame(rows, PROFILE_COLUMNS)


def profile_extracts(raw_tables: dict[str, DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName,
                  [profile_columns(raw, name) for name, raw in raw_tables.items()])


# ---------------------------------------------------------------------------
# Reference statements in DuckDB SQL over the raw extracts.

def _dup_sql(table: str, key: str, columns: list[str]) -> str:
    cols = ", ".join(f'"{c}"' for c in columns)
    return (f"SELECT '{table}' AS table_name, CAST(\"{key}\" AS VARCHAR) AS key_value, "
            f"CAST(sum(n) AS BIGINT) AS copies, CAST(count(*) AS BIGINT) AS versions "
            f"FROM (SELECT {cols}, count(*) AS n FROM {table} GROUP BY ALL) "
            f"WHERE \"{key}\" IS NOT NULL GROUP BY \"{key}\" HAVING sum(n) >= 2")


def _raw_columns(spec: ExtractSpec) -> list[str]:
    back = {dst: src for src, dst in spec.renames.items() if src != "IP Address"}
    return [back.get(c, c) for c in spec.names]


_TOKENS = ", ".join(f"'{t}'" for t in NA_TOKENS)


def _profile_sql(table: str, column: str) -> str:
    text = f"typeof(\"{column}\") = 'VARCHAR'"
    value = f'CAST("{column}" AS VARCHAR)'
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count, "
            f"count(*) - count(\"{column}\") AS null_count, "
            f"count(*) FILTER (WHERE {text} AND {value} IN ({_TOKENS})) AS token_count, "
            f"count(DISTINCT \"{column}\") AS distinct_count, "
            f"CAST(max(length({value})) FILTER (WHERE {text}) AS INTEGER) AS max_length FROM {table}")


PROFILE_EXTRACTS_SQL = "\nUNION ALL\n".join(
    _profile_sql(name, c) for name, spec in specs.ALL.items() for c in _raw_columns(spec))

DUPLICATE_KEY_REPORT_SQL = "\nUNION ALL\n".join(
    _dup_sql(t, k, _raw_columns(specs.ALL[t])) for t, k in RAW_KEYS)

ORPHAN_FACT_REFERENCES_SQL = with_loaded("""
SELECT transaction_id, 'account' AS reference, CAST(account_id AS VARCHAR) AS missing_value FROM fact
WHERE account_id IS NULL OR account_id NOT IN (SELECT account_id FROM dim_accounts)
UNION ALL
SELECT transaction_id, 'branch', CAST(branch_id AS VARCHAR) FROM fact
WHERE branch_id IS NULL OR branch_id NOT IN (SELECT branch_id FROM dim_branches)
UNION ALL
SELECT transaction_id, 'channel', CAST(channel_id AS VARCHAR) FROM fact
WHERE channel_id IS NULL OR channel_id NOT IN (SELECT channel_id FROM dim_channels)
UNION ALL
SELECT transaction_id, 'date', strftime(transaction_date, '%Y-%m-%d') FROM fact
WHERE transaction_date IS NULL OR transaction_date NOT IN (SELECT full_date FROM dim_date)
""", fact=L.FACT_TRANSACTIONS_SQL, dim_accounts=L.DIM_ACCOUNTS_SQL,
    dim_branches=L.DIM_BRANCHES_SQL, dim_channels=L.DIM_CHANNELS_SQL, dim_date=L.DIM_DATE_SQL)

ACCOUNT_OWNER_MISMATCHES_SQL = with_loaded("""
SELECT f.transaction_id, f.account_id, f.customer_id AS fact_customer_id,
       a.customer_id AS account_customer_id
FROM fact f JOIN dim_accounts a ON f.account_id = a.account_id
WHERE f.customer_id IS DISTINCT FROM a.customer_id
""", fact=L.FACT_TRANSACTIONS_SQL, dim_accounts=L.DIM_ACCOUNTS_SQL)

BALANCE_RECONCILIATION_EXCEPTIONS_SQL = with_loaded("""
SELECT transaction_id, account_id, transaction_type, amount, balance_before, balance_after,
       CAST(CASE WHEN coalesce(transaction_type IN ('DEBIT', 'TRANSFER_OUT', 'TARIK_TUNAI', 'PEMBAYARAN'), false)
                 THEN balance_before - amount ELSE balance_before + amount END AS DECIMAL(19,2))
         AS expected_balance_after,
       CAST(balance_after - CASE WHEN coalesce(transaction_type IN ('DEBIT', 'TRANSFER_OUT', 'TARIK_TUNAI',
                 'PEMBAYARAN'), false) THEN balance_before - amount ELSE balance_before + amount END
            AS DECIMAL(20,2)) AS difference
FROM fact WHERE NOT is_balance_consistent
""", fact=L.FACT_TRANSACTIONS_SQL)

TRANSACTIONS_OUTSIDE_ACCOUNT_LIFE_SQL = with_loaded("""
SELECT * FROM (
  SELECT f.transaction_id, f.account_id, f.transaction_date, a.open_date, a.close_date,
         CASE WHEN f.transaction_date < a.open_date THEN 'BEFORE_OPEN'
              WHEN f.transaction_date > a.close_date THEN 'AFTER_CLOSE' END AS violation
  FROM fact f JOIN dim_accounts a ON f.account_id = a.account_id)
WHERE violation IS NOT NULL
""", fact=L.FACT_TRANSACTIONS_SQL, dim_accounts=L.DIM_ACCOUNTS_SQL)

UNMATCHED_FRAUD_LABELS_SQL = with_loaded("""
SELECT transaction_id, transaction_code, is_fraud, fraud_score, flagged_at FROM dim_fraud_labels l
WHERE NOT EXISTS (SELECT 1 FROM fact f WHERE f.transaction_id = l.transaction_id)
""", fact=L.FACT_TRANSACTIONS_SQL, dim_fraud_labels=L.DIM_FRAUD_LABELS_SQL)

_LIMITS = specs.TRANSACTIONS.text_limits
TRANSACTION_CONSTRAINT_VIOLATIONS_SQL = f"""
WITH s AS ({staged_sql(specs.TRANSACTIONS)}),
counts AS (
  SELECT 'transaction_id' AS column_name, 'NULL_KEY' AS rule, count(*) FILTER (WHERE transaction_id IS NULL) AS v FROM s
  UNION ALL SELECT 'transaction_id', 'DUPLICATE_KEY',
    (SELECT coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM s WHERE transaction_id IS NOT NULL
                                          GROUP BY transaction_id))
  {''.join(f"UNION ALL SELECT '{c}', 'TOO_LONG', count(*) FILTER (WHERE length({c}) > {n}) FROM s " for c, n in _LIMITS.items())}
  {''.join(f"UNION ALL SELECT '{c}', 'OVERFLOW', count(*) FILTER (WHERE abs({c}) >= 10000000000000000) FROM s " for c in ('amount', 'balance_before', 'balance_after'))}
)
SELECT 'bank_transactions' AS table_name, column_name, rule, CAST(v AS BIGINT) AS violating_rows
FROM counts WHERE v > 0
"""
