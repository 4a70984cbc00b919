"""Deterministic jobs agree with their reference SQL on every scale and on odd data."""

import pytest

from segmint.plans import closures, enrich, features, ledger_jobs, month_close, reports
from segmint.plans import reference_sql as R

from .compare import assert_same_rows, duck
from .conftest import scale_dir

CASES = {
    "ledger_current": (ledger_jobs.ledger_current, R.LEDGER_CURRENT_SQL),
    "ledger_ingest": (ledger_jobs.ledger_ingest, R.LEDGER_INGEST_SQL),
    "ledger_period_restate": (ledger_jobs.ledger_period_restate, R.LEDGER_PERIOD_RESTATE_SQL),
    "duplicate_versions_report": (ledger_jobs.duplicate_versions_report, R.DUPLICATE_VERSIONS_REPORT_SQL),
    "delivery_reconciliation": (ledger_jobs.delivery_reconciliation, R.DELIVERY_RECONCILIATION_SQL),
    "late_delivery_report": (ledger_jobs.late_delivery_report, R.LATE_DELIVERY_REPORT_SQL),
    "unknown_category_rows": (ledger_jobs.unknown_category_rows, R.UNKNOWN_CATEGORY_ROWS_SQL),
    "run_labels_check": (ledger_jobs.run_labels_check, R.RUN_LABELS_CHECK_SQL),
    "segment_run_migration": (ledger_jobs.segment_run_migration, R.SEGMENT_RUN_MIGRATION_SQL),
    "enrich_ledger": (enrich.enrich_ledger, R.ENRICH_LEDGER_SQL),
    "customer_totals": (features.customer_totals, R.CUSTOMER_TOTALS_SQL),
    "standardized_features": (features.standardized_features, R.STANDARDIZED_FEATURES_SQL),
    "profile_numeric": (features.profile_numeric, R.PROFILE_NUMERIC_SQL),
    "profile_table": (features.profile_table, R.PROFILE_TABLE_SQL),
    "segment_sizes": (reports.segment_sizes, R.SEGMENT_SIZES_SQL),
    "monthly_financials": (reports.monthly_financials, R.MONTHLY_FINANCIALS_SQL),
    "monthly_financial_shares": (reports.monthly_financial_shares, R.MONTHLY_FINANCIAL_SHARES_SQL),
    "segment_financial_shares": (reports.segment_financial_shares, R.SEGMENT_FINANCIAL_SHARES_SQL),
    "segment_category_financials": (reports.segment_category_financials, R.SEGMENT_CATEGORY_FINANCIALS_SQL),
    "financials_rollup": (reports.financials_rollup, R.FINANCIALS_ROLLUP_SQL),
    "monthly_churn": (reports.monthly_churn, R.MONTHLY_CHURN_SQL),
    "reactivations": (reports.reactivations, R.REACTIVATIONS_SQL),
    "channel_churn": (reports.channel_churn, R.CHANNEL_CHURN_SQL),
    "cohort_churn": (reports.cohort_churn, R.COHORT_CHURN_SQL),
    "churn_by_ticket_band": (reports.churn_by_ticket_band, R.CHURN_BY_TICKET_BAND_SQL),
    "mean_lifetime": (reports.mean_lifetime, R.MEAN_LIFETIME_SQL),
    "monthly_profit_per_active": (reports.monthly_profit_per_active, R.MONTHLY_PROFIT_PER_ACTIVE_SQL),
    "mean_profit_per_active": (reports.mean_profit_per_active, R.MEAN_PROFIT_PER_ACTIVE_SQL),
    "customer_value_by_segment": (reports.customer_value_by_segment, R.CUSTOMER_VALUE_BY_SEGMENT_SQL),
    "segment_profitability_summary": (reports.segment_profitability_summary, R.SEGMENT_PROFITABILITY_SUMMARY_SQL),
    "category_mix": (reports.category_mix, R.CATEGORY_MIX_SQL),
    "channel_mix": (reports.channel_mix, R.CHANNEL_MIX_SQL),
    "city_mix": (reports.city_mix, R.CITY_MIX_SQL),
    "top_categories_per_segment": (reports.top_categories_per_segment, R.TOP_CATEGORIES_PER_SEGMENT_SQL),
    "status_transitions": (reports.status_transitions, R.STATUS_TRANSITIONS_SQL),
    "monthly_active_customers": (reports.monthly_active_customers, R.MONTHLY_ACTIVE_CUSTOMERS_SQL),
    "closure_churn": (closures.closure_churn, R.CLOSURE_CHURN_SQL),
    "customer_survival": (closures.customer_survival, R.CUSTOMER_SURVIVAL_SQL),
    "month_close_history": (month_close.month_close_history, R.MONTH_CLOSE_HISTORY_SQL),
    "ticket_profile_by_segment": (reports.ticket_profile_by_segment, R.TICKET_PROFILE_BY_SEGMENT_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, scale, name):
    job, sql = CASES[name]
    data_dir = scale_dir(scale)
    assert_same_rows(job(spark, data_dir), duck(data_dir), sql)
