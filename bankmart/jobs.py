"""Runnable jobs: each opens the raw delivery in a folder and returns one result.

Every function takes a SparkSession and the folder holding the raw Parquet
tables (``customers``, ``accounts``, ``bank_transactions``, ``branch_targets``
and, for a few reports, ``transaction_times`` and ``account_closures``) and returns a lazy DataFrame; nothing runs until the
caller acts on it, except for jobs that write tables, which say so.
"""

from pyspark.sql import DataFrame, SparkSession

from bankmart.plans import (
    accounts,
    closures,
    cube,
    customers,
    deliveries,
    load,
    pipeline,
    quality,
    quarantine,
    reports,
    star,
    targets,
    trends,
)
from bankmart.schemas import RAW_COLUMNS
from bankmart.session import work_folder
from bankmart.sources import load_raw, load_raw_csv, read_csv_table


class Star:
    """The star tables of one raw delivery, built lazily from its folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.raw = load_raw(spark, folder)

    @property
    def fact(self) -> DataFrame:
        r = self.raw
        return star.fact_transactions(r.bank_transactions, r.accounts, r.customers)

    def sums(self, *attributes: str, by=()) -> DataFrame:
        """Facts summed before ``attributes`` are looked up, for reports that only add up and count."""
        r = self.raw
        return star.summed_facts(r.bank_transactions, r.accounts, r.customers, attributes, by)

    @property
    def core(self) -> DataFrame:
        """Fact rows without the looked-up columns; same rows as ``fact``."""
        return star.fact_core(self.raw.bank_transactions)

    @property
    def monthly(self) -> DataFrame:
        return star.fact_monthly_kpis(self.core)

    @property
    def dim_customer(self) -> DataFrame:
        return star.dim_customer(self.raw.customers)

    @property
    def dim_account(self) -> DataFrame:
        return star.dim_account(self.raw.accounts)

    @property
    def dim_date(self) -> DataFrame:
        return star.dim_date(self.raw.bank_transactions)


# Star tables ---------------------------------------------------------------

def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    return Star(spark, folder).dim_customer


def dim_account(spark: SparkSession, folder: str) -> DataFrame:
    return Star(spark, folder).dim_account


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    return Star(spark, folder).dim_date


def fact_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return Star(spark, folder).fact


def fact_monthly_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return Star(spark, folder).monthly


def current_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return star.current_accounts(load_raw(spark, folder).accounts)


def current_customers(spark: SparkSession, folder: str) -> DataFrame:
    return star.current_customers(load_raw(spark, folder).customers)


# The nine KPI reports -------------------------------------------------------

def revenue_vs_target(spark: SparkSession, folder: str) -> DataFrame:
    s = Star(spark, folder)
    return reports.revenue_vs_target(s.monthly, s.raw.branch_targets)


def revenue_by_product_channel(spark: SparkSession, folder: str) -> DataFrame:
    return reports.revenue_by_product_channel(Star(spark, folder).sums("product", by=["channel"]))


def segment_analysis(spark: SparkSession, folder: str) -> DataFrame:
    s = Star(spark, folder)
    return reports.segment_analysis(s.core, s.dim_customer)


def regional_performance(spark: SparkSession, folder: str) -> DataFrame:
    return reports.regional_performance(Star(spark, folder).sums("region"))


def channel_mix(spark: SparkSession, folder: str) -> DataFrame:
    return reports.channel_mix(Star(spark, folder).core)


def top_customers(spark: SparkSession, folder: str) -> DataFrame:
    s = Star(spark, folder)
    return reports.top_customers(s.core, s.dim_customer)


def mom_growth(spark: SparkSession, folder: str) -> DataFrame:
    return reports.mom_growth(Star(spark, folder).monthly)


def account_status_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.account_status_summary(Star(spark, folder).dim_account)


def data_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    s = Star(spark, folder)
    return reports.data_quality_report(s.core, s.dim_account)


# Trends -----------------------------------------------------------------------

def branch_monthly_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return trends.branch_monthly_kpis(Star(spark, folder).sums("branch", by=["month"]))


def regional_mom_growth(spark: SparkSession, folder: str) -> DataFrame:
    return trends.regional_mom_growth(Star(spark, folder).sums("region", by=["month"]))


def segment_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return trends.segment_monthly_revenue(Star(spark, folder).sums("segment", by=["month"]))


def product_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return trends.product_monthly_revenue(Star(spark, folder).sums("product", by=["month"]))


def channel_monthly_mix(spark: SparkSession, folder: str) -> DataFrame:
    return trends.channel_monthly_mix(Star(spark, folder).core)


def monthly_type_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    return trends.monthly_type_breakdown(Star(spark, folder).core)


def quarterly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return trends.quarterly_revenue(Star(spark, folder).core)


def yoy_monthly_growth(spark: SparkSession, folder: str) -> DataFrame:
    return trends.yoy_monthly_growth(Star(spark, folder).monthly)


def weekday_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return trends.weekday_revenue(Star(spark, folder).core)


def daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return trends.daily_revenue(Star(spark, folder).core)


def running_revenue_ytd(spark: SparkSession, folder: str) -> DataFrame:
    return trends.running_revenue_ytd(Star(spark, folder).monthly)


def rolling_three_month_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return trends.rolling_three_month_revenue(Star(spark, folder).monthly)


def monthly_net_flow(spark: SparkSession, folder: str) -> DataFrame:
    return trends.monthly_net_flow(Star(spark, folder).core)


def branch_revenue_rank_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return trends.branch_revenue_rank_monthly(
        Star(spark, folder).sums("region", "branch", by=["month"]))


def approx_monthly_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    return trends.approx_monthly_active_customers(Star(spark, folder).core)


def amount_quantiles_by_type(spark: SparkSession, folder: str) -> DataFrame:
    return trends.amount_quantiles_by_type(Star(spark, folder).core)


# Customers --------------------------------------------------------------------

def customer_retention_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_retention_monthly(Star(spark, folder).core)


def new_vs_returning_customers_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return customers.new_vs_returning_customers_monthly(Star(spark, folder).core)


def monthly_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return customers.monthly_cohort_retention(Star(spark, folder).core)


def age_group_revenue(spark: SparkSession, folder: str) -> DataFrame:
    s = Star(spark, folder)
    return customers.age_group_revenue(s.core, s.raw.customers)


def channel_by_segment_mix(spark: SparkSession, folder: str) -> DataFrame:
    return customers.channel_by_segment_mix(Star(spark, folder).sums("segment", by=["channel"]))


def top_customers_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    s = Star(spark, folder)
    return customers.top_customers_by_segment(s.core, s.raw.customers)


def top_customers_by_region(spark: SparkSession, folder: str) -> DataFrame:
    s = Star(spark, folder)
    return customers.top_customers_by_region(s.core, s.raw.customers)


def customer_value_summary(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_value_summary(Star(spark, folder).core)


def inactive_customers(spark: SparkSession, folder: str) -> DataFrame:
    s = Star(spark, folder)
    return customers.inactive_customers(s.core, s.raw.customers)


def channel_shift_by_age_group(spark: SparkSession, folder: str) -> DataFrame:
    s = Star(spark, folder)
    return customers.channel_shift_by_age_group(s.core, s.raw.customers)


def branch_new_customers_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return customers.branch_new_customers_monthly(load_raw(spark, folder).customers)


def segment_revenue(spark: SparkSession, folder: str) -> DataFrame:
    s = Star(spark, folder)
    return customers.segment_revenue(s.core, s.dim_customer)


def customer_revenue_deciles(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_revenue_deciles(Star(spark, folder).core)


def customer_history(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_history(load_raw(spark, folder).customers)


def dashboard_kpi_cube(spark: SparkSession, folder: str) -> DataFrame:
    s = Star(spark, folder)
    return cube.dashboard_kpi_cube(s.core, s.raw.customers)


def revenue_growth_drivers(spark: SparkSession, folder: str) -> DataFrame:
    return trends.revenue_growth_drivers(Star(spark, folder).core)


# Accounts ---------------------------------------------------------------------

def balance_band_summary(spark: SparkSession, folder: str) -> DataFrame:
    return accounts.balance_band_summary(load_raw(spark, folder).accounts)


def product_holdings(spark: SparkSession, folder: str) -> DataFrame:
    return accounts.product_holdings(load_raw(spark, folder).accounts)


def interest_rate_by_product(spark: SparkSession, folder: str) -> DataFrame:
    return accounts.interest_rate_by_product(load_raw(spark, folder).accounts)


def segment_balance_summary(spark: SparkSession, folder: str) -> DataFrame:
    raw = load_raw(spark, folder)
    return accounts.segment_balance_summary(raw.accounts, raw.customers)


def dormant_account_activity(spark: SparkSession, folder: str) -> DataFrame:
    s = Star(spark, folder)
    return accounts.dormant_account_activity(s.core, s.raw.accounts)


def account_owner_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    s = Star(spark, folder)
    return accounts.account_owner_mismatch(s.raw.bank_transactions, s.raw.accounts)


def product_cross_holding(spark: SparkSession, folder: str) -> DataFrame:
    return accounts.product_cross_holding(load_raw(spark, folder).accounts)


def account_churn_monthly(spark: SparkSession, folder: str) -> DataFrame:
    raw = load_raw(spark, folder)
    return closures.account_churn_monthly(raw.accounts, raw.account_closures)


def tenure_at_close(spark: SparkSession, folder: str) -> DataFrame:
    return closures.tenure_at_close(load_raw(spark, folder).account_closures)


# Load by hour -----------------------------------------------------------------

def hourly_channel_load(spark: SparkSession, folder: str) -> DataFrame:
    raw = load_raw(spark, folder)
    return load.hourly_channel_load(raw.bank_transactions, raw.transaction_times)


def branch_hourly_load(spark: SparkSession, folder: str) -> DataFrame:
    raw = load_raw(spark, folder)
    return load.branch_hourly_load(raw.bank_transactions, raw.transaction_times)


# Data quality -----------------------------------------------------------------

def orphan_transactions(spark: SparkSession, folder: str) -> DataFrame:
    s = Star(spark, folder)
    orphans = quality.orphan_transactions(s.raw.bank_transactions, s.raw.accounts)
    return star.fact_transactions(orphans, s.raw.accounts, s.raw.customers)


def duplicate_transaction_ids(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_transaction_ids(load_raw(spark, folder).bank_transactions)


def load_audit_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return quality.load_audit_by_month(load_raw(spark, folder).bank_transactions)


def raw_value_check(spark: SparkSession, folder: str) -> DataFrame:
    raw = load_raw(spark, folder)
    return quality.raw_value_check(raw.customers, raw.accounts, raw.bank_transactions)


def column_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    raw = load_raw(spark, folder)
    return quality.column_null_profile({
        "customers": raw.customers, "accounts": raw.accounts,
        "bank_transactions": raw.bank_transactions, "branch_targets": raw.branch_targets,
    })


def late_delivery_report(spark: SparkSession, folder: str) -> DataFrame:
    return deliveries.late_delivery_report(load_raw(spark, folder).bank_transactions)


def redelivered_revenue_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return deliveries.redelivered_revenue_monthly(load_raw(spark, folder).bank_transactions)


# Targets ----------------------------------------------------------------------

def branch_revenue_vs_target(spark: SparkSession, folder: str) -> DataFrame:
    s = Star(spark, folder)
    return targets.branch_revenue_vs_target(s.sums("branch", by=["month"]), s.raw.branch_targets)


def bank_revenue_vs_total_target(spark: SparkSession, folder: str) -> DataFrame:
    s = Star(spark, folder)
    return targets.bank_revenue_vs_total_target(s.monthly, s.raw.branch_targets)


def regional_revenue_vs_target(spark: SparkSession, folder: str) -> DataFrame:
    s = Star(spark, folder)
    return targets.regional_revenue_vs_target(s.sums("region", by=["month"]), s.raw.branch_targets)


def ytd_branch_revenue_vs_target(spark: SparkSession, folder: str) -> DataFrame:
    s = Star(spark, folder)
    return targets.ytd_branch_revenue_vs_target(s.sums("branch", by=["month"]), s.raw.branch_targets)


def new_accounts_vs_target(spark: SparkSession, folder: str) -> DataFrame:
    raw = load_raw(spark, folder)
    return targets.new_accounts_vs_target(raw.accounts, raw.customers, raw.branch_targets)


def loan_disbursement_vs_target(spark: SparkSession, folder: str) -> DataFrame:
    s = Star(spark, folder)
    return targets.loan_disbursement_vs_target(s.sums("product", "branch", by=["month", "type"]),
                                                s.raw.branch_targets)


def target_coverage_check(spark: SparkSession, folder: str) -> DataFrame:
    s = Star(spark, folder)
    return targets.target_coverage_check(s.sums("branch", by=["month"]), s.raw.branch_targets)


# Jobs that write tables ---------------------------------------------------------

def star_schema_full_refresh(spark: SparkSession, folder: str, out_folder: str = None) -> DataFrame:
    """Write the five star tables (default: the work folder's ``star``); return the audit."""
    out = out_folder or work_folder(spark, "star")
    return pipeline.star_schema_full_refresh(spark, load_raw(spark, folder), out)


def star_refresh_with_quarantine(spark: SparkSession, folder: str, out_folder: str = None) -> DataFrame:
    """Write the star tables and set unreadable rows aside (default: the work folder's ``checked-star``)."""
    out = out_folder or work_folder(spark, "checked-star")
    return quarantine.star_refresh_with_quarantine(spark, load_raw(spark, folder), out)


def csv_star_refresh(spark: SparkSession, csv_folder: str, out_folder: str = None) -> DataFrame:
    """Write the star tables from a delivery of CSV folders, one per raw table; return the audit."""
    out = out_folder or work_folder(spark, "star-from-csv")
    return pipeline.star_schema_full_refresh(spark, load_raw_csv(spark, csv_folder), out)


def register_star_views(spark: SparkSession, folder: str) -> DataFrame:
    """Register the star tables and branch targets as SQL views; return their row counts."""
    return pipeline.register_star_views(spark, load_raw(spark, folder))


def star_csv_export(spark: SparkSession, folder: str, out_folder: str = None) -> DataFrame:
    """Write the star tables as CSV folders (default: the work folder's ``csv``)."""
    out = out_folder or work_folder(spark, "csv")
    return pipeline.star_csv_export(spark, load_raw(spark, folder), out)


def kpi_report_suite(spark: SparkSession, folder: str, out_folder: str = None) -> DataFrame:
    """Refresh the star schema and write the nine reports (default: the work folder's ``suite``)."""
    out = out_folder or work_folder(spark, "suite")
    return pipeline.kpi_report_suite(spark, load_raw(spark, folder), out)


def ingest_csv_table(spark: SparkSession, csv_folder: str,
                     table: str = "bank_transactions") -> DataFrame:
    """A raw table delivered as a folder of headered CSV files, columns bound by name."""
    return read_csv_table(spark, csv_folder, RAW_COLUMNS[table]).select(*RAW_COLUMNS[table])
