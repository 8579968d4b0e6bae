"""Publishing warehouse tables: full loads, quarantine loads, merges and exports.

Tables are written as new versions and published only after their checks
pass (see ``ledgerwork.sources.tablestore``), so a failed load keeps the
previous table and a rerun, also after a stop part way, publishes the same
rows again.
"""

from __future__ import annotations

import datetime as _dt
import logging
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerwork.operators.dedup import dedup_by_key
from ledgerwork.plans import loads as L
from ledgerwork.plans import sqltext as S
from ledgerwork.plans.history import customer_history_from_extracts
from ledgerwork.settings import DEFAULT_AS_OF, DEFAULT_LOAD_TIME
from ledgerwork.sources import specs
from ledgerwork.sources.extracts import extract_exists, missing_to_null, read_extract, stage
from ledgerwork.sources.tablestore import TableStore

log = logging.getLogger(__name__)


class ConstraintError(ValueError):
    """A written table breaks its key constraint and is not published."""


def check_key(spark: SparkSession, key: str, fmt: str = "parquet",
              text_limits: dict[str, int] | None = None):
    """A publish check: the key is never NULL or repeated and no text is over its limit.

    Numbers cannot overflow their columns: decimal casts fail the load first.
    """
    def check(path: str) -> None:
        table = spark.read.format(fmt).load(path)
        bad = (table.select(key).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
               .where(F.col(key).isNull() | (F.col("n") > 1)).limit(1).collect())
        if bad:
            raise ConstraintError(f"{path}: key {key} is NULL or repeated: {bad[0][0]!r}")
        limits = {c: n for c, n in (text_limits or {}).items() if c in table.columns}
        if limits:
            row = table.agg(*[F.count_if(F.length(c) > n).alias(c) for c, n in limits.items()]).first()
            over = {c: row[c] for c in limits if row[c]}
            if over:
                raise ConstraintError(f"{path}: text over its length limit in {over}")
    return check


# Warehouse table, source extract, key of the published table.
WAREHOUSE_TABLES = (
    ("dim_customers", "customers", "customer_id"),
    ("dim_accounts", "accounts", "account_id"),
    ("dim_branches", "branches", "branch_id"),
    ("dim_channels", "channels", "channel_id"),
    ("dim_date", "holidays", "date_id"),
    ("fact_transactions", "bank_transactions", "transaction_id"),
    ("dim_fraud_labels", "fraud_labels", "transaction_id"),
    ("churn_clean", "churn_records", "customer_id"),
    ("trx_sample", "trx_feed", "transaction_id"),
)


# Length limits of the published text columns, by table.
TARGET_TEXT_LIMITS = {
    "dim_customers": {**specs.CUSTOMERS.text_limits, "credit_score_segment": 20,
                      "salary_segment": 20},
    "dim_accounts": {**specs.ACCOUNTS.text_limits, "interest_segment": 30},
    "dim_branches": {**specs.BRANCHES.text_limits, "branch_type_name": 50},
    "dim_channels": {**specs.CHANNELS.text_limits, "channel_classification": 50},
    "dim_date": {"month_name": 30, "day_name": 30},
    "fact_transactions": dict(specs.TRANSACTIONS.text_limits),
    "dim_fraud_labels": {**specs.FRAUD_LABELS.text_limits, "fraud_risk_level": 20},
    "churn_clean": {**specs.CHURN.text_limits, "age_group": 20, "balance_segment": 20,
                    "credit_score_segment": 20},
    "trx_sample": dict(specs.TRX_FEED.text_limits),
}


def extract_metrics(staged: DataFrame, key: str | None) -> dict[str, int]:
    """Rows read, NULL keys and rows beyond the first per non-NULL key, from the key column."""
    if key is None:
        return {"rows_extracted": staged.count(), "null_keys_dropped": 0, "duplicates_removed": 0}
    row = (staged.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
           .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
                F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
                F.coalesce(F.sum(F.when(F.col(key).isNotNull(), F.col("n") - 1)), F.lit(0))
                 .alias("dups"))
           .first())
    return {"rows_extracted": int(row["rows"]), "null_keys_dropped": int(row["nulls"]),
            "duplicates_removed": int(row["dups"])}


@dataclass
class LoadResult:
    metrics: DataFrame
    failures: dict[str, str] = field(default_factory=dict)


def build_table(spark: SparkSession, table: str, raw: DataFrame, as_of, at) -> DataFrame:
    builders = {
        "dim_customers": lambda: L.dim_customers(raw, as_of, at),
        "dim_accounts": lambda: L.dim_accounts(raw, as_of, at),
        "dim_branches": lambda: L.dim_branches(raw, as_of, at),
        "dim_channels": lambda: L.dim_channels(raw, at),
        "dim_date": lambda: L.dim_date(spark, raw, at=at),
        "fact_transactions": lambda: L.fact_transactions(raw, at),
        "dim_fraud_labels": lambda: L.dim_fraud_labels(raw, at),
        "churn_clean": lambda: L.churn_clean(raw, at),
        "trx_sample": lambda: L.trx_sample(raw, at),
    }
    return builders[table]()


def load_warehouse(spark: SparkSession, source: str, warehouse: str, fmt: str = "parquet",
                   as_of: _dt.date = DEFAULT_AS_OF,
                   at: _dt.datetime = DEFAULT_LOAD_TIME,
                   enforce_text_limits: bool = False,
                   multi_line: bool = False) -> LoadResult:
    """Load every extract into its warehouse table with one as-of date and load time.

    Each table is published only after its key check passes on the written
    files; with ``enforce_text_limits`` text over its column's length limit
    also refuses the table (otherwise such rows are reported by
    ``checks.constraint_violations`` and published as loaded). A table whose
    extract cannot be read or whose load fails keeps its previous version; the
    others still publish, and the failures are returned by table name. The
    counts of an extract that cannot be read are NULL. Where the source keeps
    dated customer extracts, the customers' history is published with them.
    """
    store = TableStore(spark, warehouse)
    rows, failures = [], {}
    for table, extract, key in WAREHOUSE_TABLES:
        metrics = dict.fromkeys(("rows_extracted", "null_keys_dropped", "duplicates_removed"))
        try:
            spec = specs.ALL[extract]
            raw = read_extract(spark, source, spec, fmt, multi_line)
            metrics = extract_metrics(stage(raw, spec), None if table == "dim_date" else spec.key)
            if table == "dim_date":
                metrics |= {"null_keys_dropped": 0, "duplicates_removed": 0}
            df = build_table(spark, table, raw, as_of, at)
            seen = Observation(f"load_{table}")
            path = store.publish(table, df.observe(seen, F.count(F.lit(1)).alias("rows")),
                                 check_key(spark, key, text_limits=TARGET_TEXT_LIMITS.get(table)
                                           if enforce_text_limits else None))
            loaded = int(seen.get["rows"])
            log.info("published %s at %s with %d rows", table, path, loaded)
        except Exception as exc:  # one failed table must not stop the others
            failures[table] = f"{type(exc).__name__}: {exc}"
            log.error("load of %s failed; previous version kept: %s", table, exc)
            current = store.current_path(table)
            loaded = spark.read.parquet(current).count() if current else None
        rows.append((table, metrics["rows_extracted"], metrics["null_keys_dropped"],
                     metrics["duplicates_removed"], loaded))
    if extract_exists(spark, source, specs.CUSTOMER_EXTRACTS.name, fmt):
        try:
            store.publish("customer_history", customer_history_from_extracts(
                read_extract(spark, source, specs.CUSTOMER_EXTRACTS, fmt, multi_line)))
        except Exception as exc:
            failures["customer_history"] = f"{type(exc).__name__}: {exc}"
            log.error("load of customer_history failed; previous version kept: %s", exc)
    schema = ("table_name string, rows_extracted bigint, null_keys_dropped bigint, "
              "duplicates_removed bigint, rows_loaded bigint")
    return LoadResult(spark.createDataFrame(rows, schema), failures)


def publish_reports(store: TableStore, reports: dict[str, Callable[[], DataFrame]]) -> DataFrame:
    """Replace one table per report; a report that fails keeps its previous table.

    Returns the rows written per report, NULL for a failed one (see the log).
    """
    written = []
    for name, build in reports.items():
        seen = Observation(f"report_{name}")
        try:
            store.publish(name, build().observe(seen, F.count(F.lit(1)).alias("rows")))
            written.append((name, int(seen.get["rows"])))
        except Exception as exc:  # one failed report must not stop the others
            log.error("report %s failed; previous table kept: %s", name, exc)
            written.append((name, None))
    return store.spark.createDataFrame(written, "report_name string, rows_written bigint")


# -- quarantine load ---------------------------------------------------------------

def split_quarantine(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good raw rows, bad raw rows with a reason); raw values are kept unchanged."""
    cols = raw.columns
    staged_cols = [missing_to_null(F.col(c)).alias(f"_s_{c}") if t == "string" else
                   F.col(c).alias(f"_s_{c}") for c, t in raw.dtypes]
    tagged = raw.select("*", *staged_cols)
    s = {c: F.col(f"_s_{c}") for c in cols}
    bad_date = (s["transaction_date"].isNotNull()
                & F.try_to_date(s["transaction_date"], "yyyy-MM-dd").isNull())
    bad_ts = (s["transaction_at"].isNotNull()
              & F.try_to_timestamp(s["transaction_at"], F.lit("yyyy-MM-dd HH:mm:ss")).isNull())
    reason = (F.when(s["transaction_id"].isNull(), "NULL_KEY")
              .when(bad_date, "BAD_DATE").when(bad_ts, "BAD_TIMESTAMP"))
    tagged = tagged.withColumn("reason", reason).select(*cols, "reason")
    good = tagged.where(F.col("reason").isNull()).select(*cols)
    bad = tagged.where(F.col("reason").isNotNull())
    return good, bad


def load_fact_with_quarantine(spark: SparkSession, raw: DataFrame, warehouse: str,
                              at: _dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Publish good rows to the fact and bad rows, with a reason, to a quarantine table.

    Returns the published quarantine rows.
    """
    good, bad = split_quarantine(raw)
    store = TableStore(spark, warehouse)
    store.publish("fact_transactions", L.fact_transactions(good, at),
                  check_key(spark, "transaction_id"))
    store.publish("fact_quarantine", bad)
    return store.read("fact_quarantine")


# -- incremental merge ---------------------------------------------------------------

def merge_fact(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Replace the rows of keys present in the cleaned batch and add its new keys."""
    keys = batch.select("transaction_id")
    return existing.join(keys, "transaction_id", "left_anti").unionByName(batch)


def incremental_fact_merge(spark: SparkSession, raw: DataFrame, warehouse: str,
                           cutoff: _dt.date | str = "2025-07-01",
                           at: _dt.datetime = DEFAULT_LOAD_TIME,
                           merge_at: _dt.datetime = DEFAULT_LOAD_TIME,
                           into_published: bool = True) -> DataFrame:
    """Merge the rows dated from ``cutoff`` on into the published fact.

    Without a published fact, or if it is not to be used, the merge starts from
    the rows dated before ``cutoff``. The merged fact is written and checked first and published
    once, so a failed merge leaves the previous fact and the same batch
    merged twice gives the same table.
    """
    cut = F.lit(_dt.date.fromisoformat(cutoff) if isinstance(cutoff, str) else cutoff)
    staged = stage(raw, specs.TRANSACTIONS)
    before = F.to_date(F.col("transaction_date"), "yyyy-MM-dd") < cut
    store = TableStore(spark, warehouse)
    if not into_published or store.current_version("fact_transactions") is None:
        existing = L.fact_from_staged(dedup_by_key(staged.where(before), "transaction_id"), at)
    else:
        existing = store.read("fact_transactions")
    batch = L.fact_from_staged(
        dedup_by_key(staged.where(~F.coalesce(before, F.lit(False))), "transaction_id"), merge_at)
    store.publish("fact_transactions", merge_fact(existing, batch), check_key(spark, "transaction_id"))
    return store.read("fact_transactions")


# -- CSV export ------------------------------------------------------------------------

def csv_ready(df: DataFrame) -> DataFrame:
    """Booleans as True/False, other values as Spark writes them."""
    cols = []
    for name, typ in df.dtypes:
        c = F.col(f"`{name}`")
        if typ == "boolean":
            c = F.when(c, "True").when(~c, "False")
        cols.append(c.alias(name))
    return df.select(*cols)


CSV_OPTIONS = {
    "header": "true", "escape": '"', "quote": '"', "nullValue": "", "emptyValue": '""',
    "dateFormat": "yyyy-MM-dd", "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}


def export_csv(spark: SparkSession, tables: dict[str, DataFrame], target: str) -> DataFrame:
    """Write each table as a CSV folder with a header; one row per table with its count.

    Each export is a new published version of the table's folder under
    ``target``; the latest published version is the current export.
    """
    store = TableStore(spark, target)
    rows = []
    for name, df in tables.items():
        seen = Observation(f"export_{name}")
        store.publish(name, csv_ready(df).observe(seen, F.count(F.lit(1)).alias("rows")),
                      fmt="csv", **CSV_OPTIONS)
        rows.append((name, int(seen.get["rows"])))
    return spark.createDataFrame(rows, "table_name string, rows_written bigint")


def read_csv_export(spark: SparkSession, target: str, name: str, schema: str) -> DataFrame:
    """Read an export back with its header, typed by the load's schema."""
    return TableStore(spark, target).read(name, fmt="csv", multiLine="true", schema=schema,
                                          **CSV_OPTIONS)


# -- reference statement ----------------------------------------------------------------

def _merge_sql(cutoff: str = "2025-07-01") -> str:
    src = S.staged(specs.TRANSACTIONS)
    d = f"CAST(strptime(transaction_date, '%Y-%m-%d') AS DATE)"
    existing = L.fact_sql(S.dedup(specs.TRANSACTIONS, source=f"SELECT * FROM ({src}) WHERE {d} < DATE '{cutoff}'"))
    batch = L.fact_sql(S.dedup(specs.TRANSACTIONS,
                               source=f"SELECT * FROM ({src}) WHERE NOT coalesce({d} < DATE '{cutoff}', false)"))
    return (f"WITH e AS ({existing}), b AS ({batch})\n"
            f"SELECT * FROM b UNION ALL SELECT * FROM e WHERE transaction_id NOT IN "
            f"(SELECT transaction_id FROM b)")


INCREMENTAL_FACT_MERGE_SQL = _merge_sql()

_TX = [c for c, _ in specs.TRANSACTIONS.columns]
_TXT = {c for c, t in specs.TRANSACTIONS.columns if t == "string"}


def _qs(c: str) -> str:
    return S.na(c) if c in _TXT else c


LOAD_FACT_WITH_QUARANTINE_SQL = f"""
SELECT * FROM (
  SELECT {', '.join(_TX)},
         CASE WHEN transaction_id IS NULL THEN 'NULL_KEY'
              WHEN {_qs('transaction_date')} IS NOT NULL
                   AND try_strptime({_qs('transaction_date')}, '%Y-%m-%d') IS NULL THEN 'BAD_DATE'
              WHEN {_qs('transaction_at')} IS NOT NULL
                   AND try_strptime({_qs('transaction_at')}, '%Y-%m-%d %H:%M:%S') IS NULL
                THEN 'BAD_TIMESTAMP' END AS reason
  FROM bank_transactions)
WHERE reason IS NOT NULL
"""

LOAD_WAREHOUSE_TABLE_NAMES = tuple(t for t, _, _ in WAREHOUSE_TABLES)


def _metrics_sql(table: str, spec: specs.ExtractSpec, loaded_sql: str) -> str:
    loaded = f"(SELECT count(*) FROM ({loaded_sql})) AS rows_loaded"
    if table == "dim_date":
        return (f"SELECT '{table}' AS table_name, (SELECT count(*) FROM holidays) AS rows_extracted, "
                f"0 AS null_keys_dropped, 0 AS duplicates_removed, {loaded}")
    k = spec.key
    return (f"SELECT '{table}' AS table_name, count(*) AS rows_extracted, "
            f"count(*) FILTER (WHERE {k} IS NULL) AS null_keys_dropped, "
            f"count(*) - count(*) FILTER (WHERE {k} IS NULL) - count(DISTINCT {k}) AS duplicates_removed, "
            f"{loaded} FROM ({S.staged(spec)})")


_LOADED_SQL = {
    "dim_customers": L.DIM_CUSTOMERS_SQL, "dim_accounts": L.DIM_ACCOUNTS_SQL,
    "dim_branches": L.DIM_BRANCHES_SQL, "dim_channels": L.DIM_CHANNELS_SQL,
    "dim_date": L.DIM_DATE_SQL, "fact_transactions": L.FACT_TRANSACTIONS_SQL,
    "dim_fraud_labels": L.DIM_FRAUD_LABELS_SQL, "churn_clean": L.CHURN_CLEAN_SQL,
    "trx_sample": L.TRX_SAMPLE_SQL,
}

LOAD_WAREHOUSE_SQL = "\nUNION ALL\n".join(
    _metrics_sql(t, specs.ALL[e], _LOADED_SQL[t]) for t, e, _ in WAREHOUSE_TABLES)

EXPORT_EXTRACTS_CSV_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows_written FROM ({_LOADED_SQL[t]})"
    for t in ("dim_customers", "dim_accounts", "fact_transactions"))
