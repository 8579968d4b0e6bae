"""Every job with a reference statement gives the statement's rows at sf0.01."""

import os

import pytest

import oracle
from ledgerwork import jobs
from ledgerwork.plans import activity as A
from ledgerwork.plans import checks as Q
from ledgerwork.plans import feed as FD
from ledgerwork.plans import loads as L
from ledgerwork.plans import reports as R
from ledgerwork.plans import risk as K
from ledgerwork.plans import trends as T
from ledgerwork.plans import warehouse as W
from ledgerwork.streaming import monitors as SM

CASES = {
    "account_interest_accrual": (jobs.account_interest_accrual, T.ACCOUNT_INTEREST_ACCRUAL_SQL),
    "customer_cohort_retention": (jobs.customer_cohort_retention, T.CUSTOMER_COHORT_RETENTION_SQL),
    "branch_volume_forecast": (jobs.branch_volume_forecast, T.BRANCH_VOLUME_FORECAST_SQL),
    "profile_extracts": (jobs.profile_extracts, Q.PROFILE_EXTRACTS_SQL),
    "load_dim_customers": (jobs.load_dim_customers, L.DIM_CUSTOMERS_SQL),
    "load_dim_accounts": (jobs.load_dim_accounts, L.DIM_ACCOUNTS_SQL),
    "load_dim_branches": (jobs.load_dim_branches, L.DIM_BRANCHES_SQL),
    "load_dim_channels": (jobs.load_dim_channels, L.DIM_CHANNELS_SQL),
    "load_dim_date": (jobs.load_dim_date, L.DIM_DATE_SQL),
    "load_fact_transactions": (jobs.load_fact_transactions, L.FACT_TRANSACTIONS_SQL),
    "load_dim_fraud_labels": (jobs.load_dim_fraud_labels, L.DIM_FRAUD_LABELS_SQL),
    "load_churn_clean": (jobs.load_churn_clean, L.CHURN_CLEAN_SQL),
    "load_trx_sample": (jobs.load_trx_sample, L.TRX_SAMPLE_SQL),
    "trx_sample_load_report": (jobs.trx_sample_load_report, L.TRX_SAMPLE_LOAD_REPORT_SQL),
    "build_calendar": (jobs.build_calendar, L.BUILD_CALENDAR_SQL),
    "mart_transaction_analytics": (jobs.mart_transaction_analytics, R.MART_TRANSACTION_ANALYTICS_SQL),
    "top_customers_by_value": (jobs.top_customers_by_value, R.TOP_CUSTOMERS_BY_VALUE_SQL),
    "segment_distribution": (jobs.segment_distribution, R.SEGMENT_DISTRIBUTION_SQL),
    "top_branch_per_region": (jobs.top_branch_per_region, R.TOP_BRANCH_PER_REGION_SQL),
    "channel_monthly_share": (jobs.channel_monthly_share, R.CHANNEL_MONTHLY_SHARE_SQL),
    "product_performance": (jobs.product_performance, R.PRODUCT_PERFORMANCE_SQL),
    "currency_product_performance": (jobs.currency_product_performance,
                                     R.CURRENCY_PRODUCT_PERFORMANCE_SQL),
    "failed_attempt_bursts": (jobs.failed_attempt_bursts, R.FAILED_ATTEMPT_BURSTS_SQL),
    "hourly_channel_profile": (jobs.hourly_channel_profile, A.HOURLY_CHANNEL_PROFILE_SQL),
    "calendar_volume_profile": (jobs.calendar_volume_profile, A.CALENDAR_VOLUME_PROFILE_SQL),
    "branch_monthly_growth": (jobs.branch_monthly_growth, A.BRANCH_MONTHLY_GROWTH_SQL),
    "monthly_active_customers_by_segment": (jobs.monthly_active_customers_by_segment,
                                            A.MONTHLY_ACTIVE_CUSTOMERS_BY_SEGMENT_SQL),
    "customer_rfm_scores": (jobs.customer_rfm_scores, A.CUSTOMER_RFM_SCORES_SQL),
    "high_value_daily_summary": (jobs.high_value_daily_summary, A.HIGH_VALUE_DAILY_SUMMARY_SQL),
    "heavy_hitter_accounts": (jobs.heavy_hitter_accounts, A.HEAVY_HITTER_ACCOUNTS_SQL),
    "churn_rate_by_segment": (jobs.churn_rate_by_segment, A.CHURN_RATE_BY_SEGMENT_SQL),
    "churn_rollup": (jobs.churn_rollup, A.CHURN_ROLLUP_SQL),
    "customer_360_profile": (jobs.customer_360_profile, A.CUSTOMER_360_PROFILE_SQL),
    "pending_transaction_aging": (jobs.pending_transaction_aging, A.PENDING_TRANSACTION_AGING_SQL),
    "branch_customer_base": (jobs.branch_customer_base, A.BRANCH_CUSTOMER_BASE_SQL),
    "digital_adoption_by_segment": (jobs.digital_adoption_by_segment,
                                    A.DIGITAL_ADOPTION_BY_SEGMENT_SQL),
    "product_cross_holding": (jobs.product_cross_holding, A.PRODUCT_CROSS_HOLDING_SQL),
    "segment_credit_salary_matrix": (jobs.segment_credit_salary_matrix,
                                     A.SEGMENT_CREDIT_SALARY_MATRIX_SQL),
    "interest_segment_summary": (jobs.interest_segment_summary, A.INTEREST_SEGMENT_SUMMARY_SQL),
    "transaction_type_mix_by_segment": (jobs.transaction_type_mix_by_segment,
                                        A.TRANSACTION_TYPE_MIX_BY_SEGMENT_SQL),
    "first_transaction_lag": (jobs.first_transaction_lag, A.FIRST_TRANSACTION_LAG_SQL),
    "account_daily_net_flow": (jobs.account_daily_net_flow, K.ACCOUNT_DAILY_NET_FLOW_SQL),
    "account_running_balance": (jobs.account_running_balance, K.ACCOUNT_RUNNING_BALANCE_SQL),
    "account_end_of_day_balance": (jobs.account_end_of_day_balance,
                                   K.ACCOUNT_END_OF_DAY_BALANCE_SQL),
    "cash_threshold_report": (jobs.cash_threshold_report, K.CASH_THRESHOLD_REPORT_SQL),
    "account_monthly_statement": (jobs.account_monthly_statement,
                                  K.ACCOUNT_MONTHLY_STATEMENT_SQL),
    "branch_cash_position": (jobs.branch_cash_position, K.BRANCH_CASH_POSITION_SQL),
    "velocity_alerts": (jobs.velocity_alerts, K.VELOCITY_ALERTS_SQL),
    "digital_sessions": (jobs.digital_sessions, K.DIGITAL_SESSIONS_SQL),
    "amount_outliers_per_account": (jobs.amount_outliers_per_account,
                                    K.AMOUNT_OUTLIERS_PER_ACCOUNT_SQL),
    "fraud_rate_by_channel_month": (jobs.fraud_rate_by_channel_month,
                                    K.FRAUD_RATE_BY_CHANNEL_MONTH_SQL),
    "fraud_risk_level_summary": (jobs.fraud_risk_level_summary, K.FRAUD_RISK_LEVEL_SUMMARY_SQL),
    "dormant_account_activity": (jobs.dormant_account_activity, K.DORMANT_ACCOUNT_ACTIVITY_SQL),
    "inactive_active_accounts": (jobs.inactive_active_accounts, K.INACTIVE_ACTIVE_ACCOUNTS_SQL),
    "duplicate_key_report": (jobs.duplicate_key_report, Q.DUPLICATE_KEY_REPORT_SQL),
    "orphan_fact_references": (jobs.orphan_fact_references, Q.ORPHAN_FACT_REFERENCES_SQL),
    "account_owner_mismatches": (jobs.account_owner_mismatches, Q.ACCOUNT_OWNER_MISMATCHES_SQL),
    "balance_reconciliation_exceptions": (jobs.balance_reconciliation_exceptions,
                                          Q.BALANCE_RECONCILIATION_EXCEPTIONS_SQL),
    "transactions_outside_account_life": (jobs.transactions_outside_account_life,
                                          Q.TRANSACTIONS_OUTSIDE_ACCOUNT_LIFE_SQL),
    "unmatched_fraud_labels": (jobs.unmatched_fraud_labels, Q.UNMATCHED_FRAUD_LABELS_SQL),
    "transaction_constraint_violations": (jobs.transaction_constraint_violations,
                                          Q.TRANSACTION_CONSTRAINT_VIOLATIONS_SQL),
    "feed_account_summary": (jobs.feed_account_summary, FD.FEED_ACCOUNT_SUMMARY_SQL),
    "feed_device_sharing": (jobs.feed_device_sharing, FD.FEED_DEVICE_SHARING_SQL),
    "feed_login_risk": (jobs.feed_login_risk, FD.FEED_LOGIN_RISK_SQL),
    "device_linked_account_clusters": (jobs.device_linked_account_clusters,
                                       FD.DEVICE_LINKED_ACCOUNT_CLUSTERS_SQL),
    "load_warehouse": (jobs.load_warehouse, W.LOAD_WAREHOUSE_SQL),
    "load_fact_with_quarantine": (jobs.load_fact_with_quarantine,
                                  W.LOAD_FACT_WITH_QUARANTINE_SQL),
    "incremental_fact_merge": (jobs.incremental_fact_merge, W.INCREMENTAL_FACT_MERGE_SQL),
    "export_extracts_csv": (jobs.export_extracts_csv, W.EXPORT_EXTRACTS_CSV_SQL),
    "streaming_fact_ingest": (jobs.streaming_fact_ingest, L.FACT_TRANSACTIONS_SQL),
    "streaming_daily_channel_totals": (jobs.streaming_daily_channel_totals,
                                       SM.STREAMING_DAILY_CHANNEL_TOTALS_SQL),
    "streaming_failed_bursts": (jobs.streaming_failed_bursts, R.FAILED_ATTEMPT_BURSTS_SQL),
    "streaming_fraud_label_join": (jobs.streaming_fraud_label_join,
                                   SM.STREAMING_FRAUD_LABEL_JOIN_SQL),
    "streaming_trx_sample_ingest": (jobs.streaming_trx_sample_ingest,
                                    SM.STREAMING_TRX_SAMPLE_INGEST_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_statement(spark, sf001, name):
    job, sql = CASES[name]
    oracle.assert_same(job(spark, sf001), sf001, sql)


ORDERED = {
    "transaction_analytics_report": (jobs.transaction_analytics_report,
                                     R.TRANSACTION_ANALYTICS_REPORT_SQL),
    "top_customers_by_value": (jobs.top_customers_by_value, R.TOP_CUSTOMERS_BY_VALUE_SQL),
    "top_branch_per_region": (jobs.top_branch_per_region, R.TOP_BRANCH_PER_REGION_SQL),
    "channel_monthly_share": (jobs.channel_monthly_share, R.CHANNEL_MONTHLY_SHARE_SQL),
    "failed_attempt_bursts": (jobs.failed_attempt_bursts, R.FAILED_ATTEMPT_BURSTS_SQL),
}


@pytest.mark.parametrize("name", sorted(ORDERED))
def test_report_order(spark, sf001, name):
    job, sql = ORDERED[name]
    oracle.assert_same(job(spark, sf001), sf001, sql, ordered=True)


ODD_ROW_JOBS = (
    "account_interest_accrual", "customer_cohort_retention", "branch_volume_forecast",
    "profile_extracts", "orphan_fact_references", "unmatched_fraud_labels",
    "load_fact_transactions", "load_dim_customers", "load_dim_accounts", "load_dim_branches",
    "load_dim_channels", "load_dim_fraud_labels", "load_churn_clean", "load_trx_sample",
    "trx_sample_load_report",
    "mart_transaction_analytics", "top_branch_per_region", "segment_distribution",
    "channel_monthly_share", "hourly_channel_profile", "churn_rollup", "customer_360_profile",
    "account_running_balance", "digital_sessions", "velocity_alerts", "duplicate_key_report",
    "customer_rfm_scores", "feed_account_summary", "device_linked_account_clusters",
    "transaction_constraint_violations", "streaming_daily_channel_totals",
)


@pytest.mark.parametrize("name", ODD_ROW_JOBS)
def test_odd_rows_match_statements(spark, data_root, name):
    """The small folder of nulls, repeats and repeated keys gives the same rows."""
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-rows folder next to the sample folders")
    job, sql = CASES[name]
    oracle.assert_same(job(spark, odd), odd, sql)
