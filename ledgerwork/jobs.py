"""Entry points: one function per job, taking (spark, source folder).

``source`` is either a folder of raw extracts (Parquet files named after the
extract) or a warehouse published by ``load_warehouse``. From extracts, a job
builds the tables it works on with the loads of ``ledgerwork.plans.loads``;
from a warehouse it reads the published tables, which is how reports should
run at scale: the loads' deduplication then runs once, not once per report.
Jobs that work on raw extracts (loads, key and constraint checks, merges)
need the extract folder.
Reproducible parameters (the as-of date 2026-01-01 and the load time
2026-01-01 00:00:00) are fixed unless a caller passes others; jobs that write
tables put them under the session's shared checkpoint folder.
"""

from __future__ import annotations

import hashlib
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwork.plans import activity as A
from ledgerwork.plans import analysts as AN
from ledgerwork.plans import builders as B
from ledgerwork.plans import checks as Q
from ledgerwork.plans import feed as FD
from ledgerwork.plans import investigations as I
from ledgerwork.plans import loads as L
from ledgerwork.plans import models as M
from ledgerwork.plans import reports as R
from ledgerwork.plans import risk as K
from ledgerwork.plans import trends as T
from ledgerwork.plans import versions as V
from ledgerwork.plans import warehouse as W
from ledgerwork.settings import job_dir
from ledgerwork.sources import specs
from ledgerwork.sources.extracts import read_extract, stage
from ledgerwork.sources.jdbc import check_settings, jdbc_replace
from ledgerwork.sources.tablestore import TableStore
from ledgerwork.streaming import ingest as SI
from ledgerwork.streaming import monitors as SM
from ledgerwork.tables import ExtractTables, PublishedTables, tables_for


log = logging.getLogger(__name__)


def _work(spark: SparkSession, name: str, source: str) -> str:
    """Default work folder of a writing job for one source folder."""
    tag = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    return job_dir(spark, f"{name}/{tag}")


def _t(spark: SparkSession, source: str) -> ExtractTables | PublishedTables:
    """Tables of ``source``: a published warehouse, or a folder of raw extracts."""
    return tables_for(spark, source)


def _published(spark: SparkSession, source: str, table: str, rows: DataFrame) -> DataFrame:
    """Replace a table whole with ``rows`` after its key check, and read it back.

    The previous version stays current if the load or the check fails. A
    source that is itself a published warehouse is only read.
    """
    if isinstance(_t(spark, source), PublishedTables):
        return rows
    keys = {name: key for name, _, key in W.WAREHOUSE_TABLES}
    store = TableStore(spark, _work(spark, "tables", source))
    store.publish(table, rows, W.check_key(spark, keys[table]) if table in keys else None)
    return store.read(table)


# -- loads -------------------------------------------------------------------

def load_dim_customers(spark: SparkSession, source: str) -> DataFrame:
    return _published(spark, source, "dim_customers", _t(spark, source).customers)


def load_dim_accounts(spark: SparkSession, source: str) -> DataFrame:
    return _published(spark, source, "dim_accounts", _t(spark, source).accounts)


def load_dim_branches(spark: SparkSession, source: str) -> DataFrame:
    return _published(spark, source, "dim_branches", _t(spark, source).branches)


def load_dim_channels(spark: SparkSession, source: str) -> DataFrame:
    return _published(spark, source, "dim_channels", _t(spark, source).channels)


def load_dim_date(spark: SparkSession, source: str) -> DataFrame:
    return _published(spark, source, "dim_date", _t(spark, source).calendar)


def load_fact_transactions(spark: SparkSession, source: str) -> DataFrame:
    return _published(spark, source, "fact_transactions", _t(spark, source).fact)


def load_dim_fraud_labels(spark: SparkSession, source: str) -> DataFrame:
    return _published(spark, source, "dim_fraud_labels", _t(spark, source).fraud_labels)


def load_churn_clean(spark: SparkSession, source: str) -> DataFrame:
    return _published(spark, source, "churn_clean", _t(spark, source).churn)


def load_trx_sample(spark: SparkSession, source: str) -> DataFrame:
    return _published(spark, source, "trx_sample", _t(spark, source).trx_sample)


def trx_sample_load_report(spark: SparkSession, source: str) -> DataFrame:
    """Counts of the feed load: rows read, duplicates removed, rows loaded."""
    return L.trx_sample_metrics(_t(spark, source).raw("trx_feed"))


def build_calendar(spark: SparkSession, source: str) -> DataFrame:
    t = _t(spark, source)
    return L.build_calendar(spark, L.holiday_dates(t.raw("holidays")))


# -- standard reports ----------------------------------------------------------

def mart_transaction_analytics(spark: SparkSession, source: str) -> DataFrame:
    """Write the analytics mart and return it."""
    mart = R.mart_transaction_analytics(_t(spark, source).fact)
    return _published(spark, source, "mart_transaction_analytics", mart)


def transaction_analytics_report(spark: SparkSession, source: str) -> DataFrame:
    return R.transaction_analytics_report(R.mart_transaction_analytics(_t(spark, source).fact))


def top_customers_by_value(spark: SparkSession, source: str) -> DataFrame:
    t = _t(spark, source)
    return R.top_customers_by_value(t.fact, t.accounts, t.customers)


def segment_distribution(spark: SparkSession, source: str) -> DataFrame:
    t = _t(spark, source)
    return R.segment_distribution(t.fact, t.accounts, t.customers)


def top_branch_per_region(spark: SparkSession, source: str) -> DataFrame:
    t = _t(spark, source)
    return R.top_branch_per_region(t.fact, t.branches)


def channel_monthly_share(spark: SparkSession, source: str) -> DataFrame:
    t = _t(spark, source)
    return R.channel_monthly_share(t.fact, t.channels, t.calendar)


def product_performance(spark: SparkSession, source: str) -> DataFrame:
    t = _t(spark, source)
    return R.product_performance(t.fact, t.accounts)


def currency_product_performance(spark: SparkSession, source: str) -> DataFrame:
    t = _t(spark, source)
    return R.product_performance(t.fact, t.accounts, by_currency=True)


def failed_attempt_bursts(spark: SparkSession, source: str) -> DataFrame:
    t = _t(spark, source)
    return R.failed_attempt_bursts(t.fact, t.accounts, t.customers)


# -- activity analytics --------------------------------------------------------

def hourly_channel_profile(spark: SparkSession, source: str) -> DataFrame:
    return A.hourly_channel_profile(_t(spark, source).fact)


def calendar_volume_profile(spark: SparkSession, source: str) -> DataFrame:
    t = _t(spark, source)
    return A.calendar_volume_profile(t.fact, t.calendar)


def branch_monthly_growth(spark: SparkSession, source: str) -> DataFrame:
    t = _t(spark, source)
    return A.branch_monthly_growth(t.fact, t.branches)


def monthly_active_customers_by_segment(spark: SparkSession, source: str) -> DataFrame:
    t = _t(spark, source)
    return A.monthly_active_customers_by_segment(t.fact, t.accounts, t.customers)


def customer_rfm_scores(spark: SparkSession, source: str) -> DataFrame:
    t = _t(spark, source)
    return A.customer_rfm_scores(t.fact, t.accounts, t.customers)


def high_value_daily_summary(spark: SparkSession, source: str) -> DataFrame:
    return A.high_value_daily_summary(_t(spark, source).fact)


def approx_distinct_customers_by_branch_month(spark: SparkSession, source: str) -> DataFrame:
    return A.approx_distinct_customers_by_branch_month(_t(spark, source).fact)


def approx_amount_quantiles_by_type(spark: SparkSession, source: str) -> DataFrame:
    return A.approx_amount_quantiles_by_type(_t(spark, source).fact)


def heavy_hitter_accounts(spark: SparkSession, source: str) -> DataFrame:
    return A.heavy_hitter_accounts(_t(spark, source).fact)


def churn_rate_by_segment(spark: SparkSession, source: str) -> DataFrame:
    return A.churn_rate_by_segment(_t(spark, source).churn)


def churn_rollup(spark: SparkSession, source: str) -> DataFrame:
    return A.churn_rollup(_t(spark, source).churn)


def customer_360_profile(spark: SparkSession, source: str) -> DataFrame:
    t = _t(spark, source)
    return A.customer_360_profile(t.customers, t.accounts, t.fact, t.fraud_labels)


def pending_transaction_aging(spark: SparkSession, source: str) -> DataFrame:
    return A.pending_transaction_aging(_t(spark, source).fact)


def branch_customer_base(spark: SparkSession, source: str) -> DataFrame:
    t = _t(spark, source)
    return A.branch_customer_base(t.customers, t.branches)


def digital_adoption_by_segment(spark: SparkSession, source: str) -> DataFrame:
    t = _t(spark, source)
    return A.digital_adoption_by_segment(t.fact, t.accounts, t.customers, t.channels)


def product_cross_holding(spark: SparkSession, source: str) -> DataFrame:
    return A.product_cross_holding(_t(spark, source).accounts)


def segment_credit_salary_matrix(spark: SparkSession, source: str) -> DataFrame:
    return A.segment_credit_salary_matrix(_t(spark, source).customers)


def interest_segment_summary(spark: SparkSession, source: str) -> DataFrame:
    return A.interest_segment_summary(_t(spark, source).accounts)


def transaction_type_mix_by_segment(spark: SparkSession, source: str) -> DataFrame:
    t = _t(spark, source)
    return A.transaction_type_mix_by_segment(t.fact, t.accounts, t.customers)


def first_transaction_lag(spark: SparkSession, source: str) -> DataFrame:
    t = _t(spark, source)
    return A.first_transaction_lag(t.fact, t.accounts, t.customers)


# -- account monitoring and fraud ------------------------------------------------

def account_daily_net_flow(spark: SparkSession, source: str) -> DataFrame:
    return K.account_daily_net_flow(_t(spark, source).fact)


def account_running_balance(spark: SparkSession, source: str) -> DataFrame:
    return K.account_running_balance(_t(spark, source).fact)


def account_end_of_day_balance(spark: SparkSession, source: str) -> DataFrame:
    return K.account_end_of_day_balance(_t(spark, source).fact)


def account_monthly_statement(spark: SparkSession, source: str) -> DataFrame:
    return K.account_monthly_statement(_t(spark, source).fact)


def branch_cash_position(spark: SparkSession, source: str) -> DataFrame:
    return K.branch_cash_position(_t(spark, source).fact)


def cash_threshold_report(spark: SparkSession, source: str) -> DataFrame:
    t = _t(spark, source)
    return K.cash_threshold_report(t.fact, t.accounts, t.customers)


def velocity_alerts(spark: SparkSession, source: str) -> DataFrame:
    return K.velocity_alerts(_t(spark, source).fact)


def digital_sessions(spark: SparkSession, source: str) -> DataFrame:
    t = _t(spark, source)
    return K.digital_sessions(t.fact, t.channels)


def amount_outliers_per_account(spark: SparkSession, source: str) -> DataFrame:
    return K.amount_outliers_per_account(_t(spark, source).fact)


def fraud_rate_by_channel_month(spark: SparkSession, source: str) -> DataFrame:
    t = _t(spark, source)
    return K.fraud_rate_by_channel_month(t.fraud_labels, t.fact, t.channels)


def fraud_risk_level_summary(spark: SparkSession, source: str) -> DataFrame:
    return K.fraud_risk_level_summary(_t(spark, source).fraud_labels)


def dormant_account_activity(spark: SparkSession, source: str) -> DataFrame:
    t = _t(spark, source)
    return K.dormant_account_activity(t.fact, t.accounts)


def inactive_active_accounts(spark: SparkSession, source: str) -> DataFrame:
    t = _t(spark, source)
    return K.inactive_active_accounts(t.accounts, t.fact)


def stratified_sample_transactions(spark: SparkSession, source: str) -> DataFrame:
    return K.stratified_sample_transactions(_t(spark, source).fact)


def fraud_flag_balances(spark: SparkSession, source: str) -> DataFrame:
    t = _t(spark, source)
    return I.fraud_flag_balances(t.fraud_labels, t.fact)


def activity_before_fraud(spark: SparkSession, source: str) -> DataFrame:
    t = _t(spark, source)
    return I.activity_before_fraud(t.fact, t.fraud_labels)


# -- data quality ----------------------------------------------------------------

def duplicate_key_report(spark: SparkSession, source: str) -> DataFrame:
    t = _t(spark, source)
    return Q.duplicate_key_report({name: t.raw(name) for name, _ in Q.RAW_KEYS})


def orphan_fact_references(spark: SparkSession, source: str) -> DataFrame:
    t = _t(spark, source)
    return Q.orphan_fact_references(t.fact, t.accounts, t.branches, t.channels, t.calendar)


def account_owner_mismatches(spark: SparkSession, source: str) -> DataFrame:
    t = _t(spark, source)
    return Q.account_owner_mismatches(t.fact, t.accounts)


def balance_reconciliation_exceptions(spark: SparkSession, source: str) -> DataFrame:
    return Q.balance_reconciliation_exceptions(_t(spark, source).fact)


def transactions_outside_account_life(spark: SparkSession, source: str) -> DataFrame:
    t = _t(spark, source)
    return Q.transactions_outside_account_life(t.fact, t.accounts)


def unmatched_fraud_labels(spark: SparkSession, source: str) -> DataFrame:
    t = _t(spark, source)
    return Q.unmatched_fraud_labels(t.fraud_labels, t.fact)


def transaction_constraint_violations(spark: SparkSession, source: str) -> DataFrame:
    t = _t(spark, source)
    return Q.transaction_constraint_violations(stage(t.raw("bank_transactions"), Q.WIDE_TRANSACTIONS))


def profile_extracts(spark: SparkSession, source: str) -> DataFrame:
    """Missing values, distinct values and text lengths of every raw column, before any load."""
    t = _t(spark, source)
    return Q.profile_extracts({name: t.raw(name) for name in specs.ALL})


# -- customers and branches over time -------------------------------------------

def customer_history_scd2(spark: SparkSession, source: str) -> DataFrame:
    return _t(spark, source).customer_history


def account_interest_accrual(spark: SparkSession, source: str) -> DataFrame:
    t = _t(spark, source)
    return T.account_interest_accrual(K.account_end_of_day_balance(t.fact), t.accounts)


def customer_cohort_retention(spark: SparkSession, source: str) -> DataFrame:
    t = _t(spark, source)
    return T.customer_cohort_retention(t.fact, t.accounts, t.customers)


def monthly_value_by_segment_at_time(spark: SparkSession, source: str) -> DataFrame:
    t = _t(spark, source)
    return T.monthly_value_by_segment_at_time(t.fact, t.accounts, t.customer_history)


def branch_volume_forecast(spark: SparkSession, source: str) -> DataFrame:
    """Forecast per branch and day; logs its error and that of repeating the last week."""
    fact = _t(spark, source).fact
    forecast = T.branch_volume_forecast(fact)
    errors = T.forecast_errors(forecast, fact).first()
    log.info("forecast error %s, error of repeating the last week %s",
             errors["forecast_error"], errors["repeat_error"])
    return forecast


# -- second feed -------------------------------------------------------------------

def feed_account_summary(spark: SparkSession, source: str) -> DataFrame:
    return FD.feed_account_summary(_t(spark, source).trx_sample)


def feed_device_sharing(spark: SparkSession, source: str) -> DataFrame:
    return FD.feed_device_sharing(_t(spark, source).trx_sample)


def feed_login_risk(spark: SparkSession, source: str) -> DataFrame:
    return FD.feed_login_risk(_t(spark, source).trx_sample)


def device_linked_account_clusters(spark: SparkSession, source: str) -> DataFrame:
    return FD.device_linked_account_clusters(_t(spark, source).trx_sample)


def device_handovers(spark: SparkSession, source: str) -> DataFrame:
    return I.device_handovers(_t(spark, source).trx_sample)


def feed_risk_spread(spark: SparkSession, source: str) -> DataFrame:
    return I.feed_risk_spread(_t(spark, source).trx_sample)


def feed_anomaly_scores(spark: SparkSession, source: str) -> DataFrame:
    return FD.feed_anomaly_scores(_t(spark, source).trx_sample)


# -- publishing ----------------------------------------------------------------------

def load_warehouse(spark: SparkSession, source: str, warehouse: str | None = None) -> DataFrame:
    """Load all nine tables; one row per table, also for loads that failed (see the log)."""
    return W.load_warehouse(spark, source, warehouse or _work(spark, "warehouse", source)).metrics


def publish_reports(spark: SparkSession, source: str, warehouse: str | None = None) -> DataFrame:
    """Load the warehouse, then write its analytics reports as tables beside it."""
    target = warehouse or _work(spark, "reports", source)
    W.load_warehouse(spark, source, target)
    t = PublishedTables(spark, target)
    return W.publish_reports(TableStore(spark, target), {
        "mart_transaction_analytics": lambda: R.mart_transaction_analytics(t.fact),
        "top_customers_by_value": lambda: R.top_customers_by_value(t.fact, t.accounts, t.customers),
        "segment_distribution": lambda: R.segment_distribution(t.fact, t.accounts, t.customers),
        "top_branch_per_region": lambda: R.top_branch_per_region(t.fact, t.branches),
        "channel_monthly_share": lambda: R.channel_monthly_share(t.fact, t.channels, t.calendar),
        "product_performance": lambda: R.product_performance(t.fact, t.accounts),
        "failed_attempt_bursts": lambda: R.failed_attempt_bursts(t.fact, t.accounts, t.customers),
    })


def publish_analyst_copy(spark: SparkSession, source: str, target: str | None = None, secret: str | None = None) -> DataFrame:
    """Replace the analysts' copy of customers, accounts, fact and labels; return the copied fact.

    Without ``secret`` a random one is drawn on the first run and kept under the job folder, away from the
    copy: whoever may read the copy must not be able to read that folder.
    """
    t = _t(spark, source)
    keys = AN.token_keys(spark, secret) if secret is not None else AN.kept_keys(spark, job_dir(spark, "token-keys"))
    tables = {"dim_customers": t.customers, "dim_accounts": t.accounts, "fact_transactions": t.fact,
              "dim_fraud_labels": t.fraud_labels}
    return AN.publish_analyst_copy(spark, tables, keys, target or _work(spark, "analysts", source))["fact_transactions"]


def load_fact_with_quarantine(spark: SparkSession, source: str,
                              warehouse: str | None = None) -> DataFrame:
    raw = _t(spark, source).raw("bank_transactions")
    return W.load_fact_with_quarantine(spark, raw,
                                       warehouse or _work(spark, "quarantine", source))


def incremental_fact_merge(spark: SparkSession, source: str,
                           warehouse: str | None = None) -> DataFrame:
    """Merge the latest rows of the extract into the fact of its earlier ones, or into a named warehouse's fact."""
    raw = _t(spark, source).raw("bank_transactions")
    return W.incremental_fact_merge(spark, raw, warehouse or _work(spark, "merge", source),
                                    into_published=warehouse is not None)


def warehouse_version_changes(spark: SparkSession, source: str, warehouse: str | None = None,
                              before: str | None = None, after: str | None = None) -> DataFrame:
    """Customers added, removed and changed between two dated extracts, by default the latest two."""
    raw = read_extract(spark, source, specs.CUSTOMER_EXTRACTS)
    return V.warehouse_version_changes(spark, raw, warehouse or _work(spark, "versions", source), before, after)


def export_extracts_csv(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    t = _t(spark, source)
    tables = {"dim_customers": t.customers, "dim_accounts": t.accounts,
              "fact_transactions": t.fact}
    return W.export_csv(spark, tables, target or _work(spark, "exports", source))


# -- streaming ------------------------------------------------------------------------

def _stream_dirs(spark: SparkSession, name: str, source: str) -> tuple[str, str]:
    root = _work(spark, f"streams/{name}", source)
    return root, f"{root}/_checkpoints"


def _run(query) -> None:
    query.awaitTermination()


def _ingested_facts(spark: SparkSession, source: str, root: str, ckpt: str) -> str:
    sink = f"{root}/fact_transactions"
    _run(SI.ingest_facts(spark, source, sink, f"{ckpt}/fact_ingest"))
    return sink


def streaming_fact_ingest(spark: SparkSession, source: str) -> DataFrame:
    root, ckpt = _stream_dirs(spark, "fact_ingest", source)
    return spark.read.parquet(_ingested_facts(spark, source, root, ckpt))


def streaming_daily_channel_totals(spark: SparkSession, source: str) -> DataFrame:
    root, ckpt = _stream_dirs(spark, "daily_channel_totals", source)
    facts = _ingested_facts(spark, source, root, ckpt)
    _run(SM.daily_channel_totals(spark, facts, root, f"{ckpt}/totals"))
    return TableStore(spark, root).read("daily_channel_totals")


def streaming_failed_bursts(spark: SparkSession, source: str) -> DataFrame:
    root, ckpt = _stream_dirs(spark, "failed_bursts", source)
    facts = _ingested_facts(spark, source, root, ckpt)
    t = _t(spark, source)
    _run(SM.failed_bursts(spark, facts, t.accounts, t.customers, root, f"{ckpt}/bursts"))
    return TableStore(spark, root).read("failed_bursts")


def streaming_hourly_counts_watermark(spark: SparkSession, source: str) -> DataFrame:
    root, ckpt = _stream_dirs(spark, "hourly_counts", source)
    facts = _ingested_facts(spark, source, root, ckpt)
    sink = f"{root}/hourly_counts"
    _run(SM.hourly_counts(spark, facts, sink, f"{ckpt}/hourly"))
    return spark.read.parquet(sink)


def streaming_fraud_label_join(spark: SparkSession, source: str) -> DataFrame:
    root, ckpt = _stream_dirs(spark, "fraud_label_join", source)
    facts = _ingested_facts(spark, source, root, ckpt)
    labels = f"{root}/fraud_labels"
    _run(SI.ingest_fraud_labels(spark, source, labels, f"{ckpt}/label_ingest"))
    sink = f"{root}/matches"
    _run(SM.fraud_label_join(spark, facts, labels, sink, f"{ckpt}/join"))
    return spark.read.parquet(sink)


def streaming_trx_sample_ingest(spark: SparkSession, source: str) -> DataFrame:
    root, ckpt = _stream_dirs(spark, "trx_sample_ingest", source)
    sink = f"{root}/trx_sample"
    _run(SI.ingest_trx_feed(spark, source, sink, f"{ckpt}/feed"))
    return spark.read.parquet(sink)


def streaming_unbooked_messages(spark: SparkSession, source: str) -> DataFrame:
    root, ckpt = _stream_dirs(spark, "unbooked_messages", source)
    _run(SM.unbooked_messages(spark, source, root, f"{ckpt}/unbooked"))
    return TableStore(spark, root).read("unbooked_messages")


# -- stand-in tables --------------------------------------------------------------------

def generate_customers(spark: SparkSession, source: str) -> DataFrame:
    """As many stand-in customers as the customer extract has rows."""
    t = _t(spark, source)
    return B.generate_customers(spark, t.branches, t.raw("customers").count())


def expand_accounts(spark: SparkSession, source: str) -> DataFrame:
    return B.expand_accounts(_t(spark, source).customers)


def draw_transactions(spark: SparkSession, source: str) -> DataFrame:
    """As many stand-in transactions as the transaction extract has rows."""
    t = _t(spark, source)
    return B.draw_transactions(spark, t.accounts, t.channels, t.raw("bank_transactions").count())


def sample_fraud_labels(spark: SparkSession, source: str) -> DataFrame:
    return B.sample_fraud_labels(_t(spark, source).fact)


def generate_dataset(spark: SparkSession, source: str, target: str | None = None, n: int | None = None,
                     seed: int = 42) -> DataFrame:
    """Write a stand-in dataset of ``n`` customers as CSV extracts, by default as many as the bank has."""
    t = _t(spark, source)
    if n is None:
        n = t.raw("customers").agg(F.count_distinct("customer_id")).first()[0]
    tables = B.generate_dataset(spark, t.raw("branches"), t.raw("channels"), build_calendar(spark, source), n, seed)
    return (W.export_csv(spark, tables, target or _work(spark, "dataset", source))
            .withColumnRenamed("table_name", "file_name"))


# -- models ------------------------------------------------------------------------------

def _model_path(spark: SparkSession, name: str) -> str:
    """A new folder for one trained model."""
    return f"{job_dir(spark, 'models')}/{name}-{uuid.uuid4().hex}"


def churn_model(spark: SparkSession, source: str) -> DataFrame:
    result = M.churn_model(_t(spark, source).churn, model_path=_model_path(spark, "churn"))
    return result.scores


def fraud_classifier(spark: SparkSession, source: str) -> DataFrame:
    t = _t(spark, source)
    result = M.fraud_classifier(t.fact, t.fraud_labels, t.channels,
                                model_path=_model_path(spark, "fraud"))
    return result.scores


def customer_kmeans_segments(spark: SparkSession, source: str) -> DataFrame:
    t = _t(spark, source)
    return M.customer_kmeans_segments(t.fact, t.accounts, t.customers)


# -- database export ------------------------------------------------------------------

def export_trx_sample_jdbc(spark: SparkSession, source: str, options: dict[str, str],
                           table: str = "trx_sample") -> DataFrame:
    """Replace a database table's rows with the loaded feed sample.

    ``options`` holds url, user, password, database and host; a missing one
    fails the job before any data is read. The target keeps its definition
    (rows are truncated, not the table dropped). Returns the rows written.
    """
    check_settings(options)
    sample = _t(spark, source).trx_sample
    jdbc_replace(sample, table, options)
    return sample
