"""Each query against its reference SQL on the sf0.01 delivery."""

import pytest

from bankmart import jobs
from bankmart.plans import sql as reference_sql
from tests.oracle import assert_matches_reference

# Queries whose row order is part of their result.
ORDERED = {
    "fact_monthly_kpis", "dim_date", "revenue_vs_target", "revenue_by_product_channel",
    "segment_analysis", "regional_performance", "channel_mix", "top_customers",
    "mom_growth", "account_status_summary", "data_quality_report", "monthly_net_flow",
}


@pytest.mark.parametrize("name", reference_sql.available())
def test_query_matches_reference_sql(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    rows = assert_matches_reference(df, sf001, name, ordered=name in ORDERED)
    assert rows > 0


# The odd delivery has kept rows with unparseable amounts, so only queries that never
# build the fact can run on it.
ODD_SAFE = [
    "dim_customer", "dim_account", "dim_date", "current_accounts", "current_customers",
    "account_status_summary", "balance_band_summary", "product_holdings",
    "interest_rate_by_product", "account_owner_mismatch", "duplicate_transaction_ids",
    "load_audit_by_month", "raw_value_check", "column_null_profile", "new_accounts_vs_target",
    "segment_balance_summary", "branch_new_customers_monthly", "customer_history", "product_cross_holding",
    "account_churn_monthly", "tenure_at_close", "hourly_channel_load", "branch_hourly_load", "late_delivery_report",
]


@pytest.mark.parametrize("name", ODD_SAFE)
def test_query_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    df = getattr(jobs, name)(spark, odd_dir)
    assert_matches_reference(df, odd_dir, name, ordered=name in ORDERED)
