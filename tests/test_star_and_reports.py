"""Star builders and the nine reports on the hand-made delivery, values worked out by hand."""

import datetime
from decimal import Decimal as D

import pytest

from bankmart import jobs
from tests.fixtures import write_delivery


@pytest.fixture(scope="module")
def edge(spark, tmp_path_factory):
    return write_delivery(spark, str(tmp_path_factory.mktemp("edge")))


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_fact_transactions(spark, edge):
    fact = {(r.transaction_id, r.account_id): r for r in jobs.fact_transactions(spark, edge).collect()}
    assert len(fact) == 7
    assert ("t4", "a1") not in fact
    t1 = fact[("t1", "a1")]
    assert (t1.product, t1.region, t1.branch, t1.segment) == ("Savings Account", "North", "n1", " Retail ")
    t2 = fact[("t2", "a2")]
    assert t2.status is None and (t2.product, t2.segment) == ("Credit Card", "Wealth")
    t3 = fact[("t3", "a4")]
    assert (t3.product, t3.region, t3.branch) == ("Personal Loan", None, "s1")
    orphan = fact[("t5", "a9")]
    assert (orphan.product, orphan.region, orphan.branch, orphan.segment) == ("Unknown",) * 4
    null_customer = fact[("t5", "a3")]
    assert null_customer.date == datetime.date(2022, 3, 6)
    assert (null_customer.product, null_customer.region) == ("Mortgage", "Unknown")
    assert fact[("t7", "a1")].amount == D("20.01")


def test_fact_monthly_kpis(spark, edge):
    assert rows(jobs.fact_monthly_kpis(spark, edge)) == [
        ("2022-01", D("110.00"), 3, 3),
        ("2022-03", D("55.00"), 2, 2),
        ("2022-04", D("0.00"), 1, 1),
        ("2022-05", D("20.01"), 1, 1),
    ]


def test_dim_customer(spark, edge):
    got = rows(jobs.dim_customer(spark, edge).select(
        "customer_id", "segment", "age_group", "tenure_days", "tenure_band"))
    assert got == [
        ("c1", "Retail", "18-25", 364, "New (<1yr)"),
        ("c2", "Premium", "26-40", 365, "Growing (1-3yr)"),
        ("c3", "Business", "41-60", 1094, "Growing (1-3yr)"),
        ("c4", "Student", "60+", 1095, "Loyal (3yr+)"),
        ("c5", "Retail", "26-40", -10, "New (<1yr)"),
        ("c6", "Retail", "41-60", 1461, "Loyal (3yr+)"),
        ("c2", "Wealth", "26-40", 365, "Growing (1-3yr)"),
    ]


def test_dim_account(spark, edge):
    got = rows(jobs.dim_account(spark, edge).select("balance", "balance_band", "open_date"))
    assert got == [
        (D("-0.01"), "Negative", datetime.date(2020, 1, 1)),
        (D("0.00"), "<5k", datetime.date(2020, 1, 1)),
        (D("5000.00"), "<5k", None),
        (D("5000.00"), "<50k", datetime.date(2020, 1, 1)),
        (D("50000.00"), "50k+", datetime.date(2022, 1, 9)),
    ]


def test_dim_date(spark, edge):
    got = rows(jobs.dim_date(spark, edge))
    assert len(got) == 6
    assert got[0] == (datetime.date(2022, 1, 1), 2022, "Q1", 1, "January", 52, 6, "Saturday", "Yes")
    assert datetime.date(2022, 2, 14) in [r[0] for r in got]


def test_current_records(spark, edge):
    assert [r.segment for r in jobs.current_customers(spark, edge).collect()
            if r.customer_id == "c2"] == ["Wealth"]
    assert [r.product for r in jobs.current_accounts(spark, edge).collect()
            if r.account_id == "a4"] == ["Personal Loan"]


def test_revenue_vs_target(spark, edge):
    assert rows(jobs.revenue_vs_target(spark, edge)) == [
        ("2022-01", D("110.00"), D("100.00"), D("110.0"), D("10.00")),
        ("2022-01", D("110.00"), D("220.00"), D("50.0"), D("-110.00")),
        ("2022-03", D("55.00"), D("0.00"), None, D("55.00")),
    ]


def test_revenue_by_product_channel(spark, edge):
    assert rows(jobs.revenue_by_product_channel(spark, edge)) == [
        ("Savings Account", "Online", 1, D("100.00"), D("100.00")),
        ("Mortgage", "Branch", 1, D("60.00"), D("60.00")),
        ("Savings Account", "ATM", 1, D("20.01"), D("20.01")),
        ("Personal Loan", "Online", 1, D("10.00"), D("10.00")),
        ("Unknown", "Phone", 1, D("-5.00"), D("-5.00")),
    ]


def test_segment_analysis(spark, edge):
    assert rows(jobs.segment_analysis(spark, edge)) == [
        ("Business", "Growing (1-3yr)", 1, 1, D("500.00"), D("500.00")),
        ("Retail", "New (<1yr)", 1, 2, D("120.01"), D("60.01")),
        ("Premium", "Growing (1-3yr)", 1, 1, D("40.00"), D("40.00")),
        ("Wealth", "Growing (1-3yr)", 1, 1, D("40.00"), D("40.00")),
        ("Student", "Loyal (3yr+)", 1, 1, D("10.00"), D("10.00")),
    ]


def test_regional_performance(spark, edge):
    assert rows(jobs.regional_performance(spark, edge)) == [
        ("North", 1, 2, D("120.01"), D("60.01")),
        ("Unknown", 1, 2, D("55.00"), D("27.50")),
        (None, 1, 1, D("10.00"), D("10.00")),
    ]


def test_channel_mix(spark, edge):
    assert rows(jobs.channel_mix(spark, edge)) == [
        ("Online", 3, D("42.9"), D("610.00")),
        ("ATM", 2, D("28.6"), D("60.01")),
        ("Branch", 1, D("14.3"), D("60.00")),
        ("Phone", 1, D("14.3"), D("-5.00")),
    ]


def test_top_customers(spark, edge):
    got = rows(jobs.top_customers(spark, edge).select("customer_id", "segment", "total_value"))
    assert got == [
        ("c3", "Business", D("500.00")),
        ("c1", "Retail", D("120.01")),
        ("c2", "Premium", D("40.00")),
        ("c2", "Wealth", D("40.00")),
        ("c4", "Student", D("10.00")),
    ]


def test_mom_growth(spark, edge):
    assert [r.mom_growth_pct for r in jobs.mom_growth(spark, edge).collect()] == [
        None, D("-50.00"), D("-100.00"), None]


def test_account_status_summary(spark, edge):
    assert rows(jobs.account_status_summary(spark, edge)) == [
        ("Credit Card", "Active", 1, D("0.00"), D("0.00")),
        ("Mortgage", "Active", 1, D("5000.00"), D("5000.00")),
        ("Mortgage", "Dormant", 1, D("5000.00"), D("5000.00")),
        ("Personal Loan", "Active", 1, D("50000.00"), D("50000.00")),
        ("Savings Account", "Active", 1, D("-0.01"), D("-0.01")),
    ]


def test_data_quality_report(spark, edge):
    assert rows(jobs.data_quality_report(spark, edge)) == [
        ("Null customer_id in transactions", 1),
        ("Orphaned account_id", 1),
        ("Negative amounts", 1),
        ("Duplicate transaction_ids", 1),
    ]


def test_branch_revenue_vs_target(spark, edge):
    got = {(r.month, r.branch): (r.actual_revenue, r.achievement_pct)
           for r in jobs.branch_revenue_vs_target(spark, edge).collect()}
    assert got == {
        ("2022-01", "n1"): (D("100.00"), D("100.0")),
        ("2022-01", "n2"): (D("0.00"), D("0.0")),
        ("2022-01", "s1"): (D("10.00"), D("4.5")),
        ("2022-03", "n1"): (D("0.00"), None),
        ("2022-06", "n1"): (D("0.00"), D("0.0")),
    }


def test_segment_revenue(spark, edge):
    assert sorted(rows(jobs.segment_revenue(spark, edge))) == [
        ("Retail", D("120.01")), ("Student", D("10.00"))]


@pytest.mark.parametrize("table, bad_row, job", [
    ("customers", ("c7", "g", "Retail", "x", "North", "n1", "2020-01-01"), jobs.dim_customer),
    ("bank_transactions", ("t8", "2022-02-30", "a1", "c1", "Fee", "1.00", "ATM", "Completed"),
     jobs.fact_transactions),
    ("bank_transactions", ("t8", "2022-02-03", "a1", "c1", "Fee", "12,50", "ATM", "Pending"),
     jobs.fact_transactions),
    ("bank_transactions", ("t8", "2022-02-03", "a1", "c1", "Fee", None, "ATM", None),
     jobs.fact_transactions),
])
def test_unparseable_values_fail_the_job(spark, tmp_path, table, bad_row, job):
    from tests.fixtures import TABLES

    folder = write_delivery(spark, str(tmp_path), {table: TABLES[table] + [bad_row]})
    with pytest.raises(Exception, match="cannot parse"):
        job(spark, folder).collect()


def test_odd_delivery_fails_the_fact_but_not_the_dimensions(spark, odd_dir):
    # The odd tables have kept rows with NULL amounts, which the fact must reject.
    with pytest.raises(Exception, match="cannot parse"):
        jobs.fact_transactions(spark, odd_dir).collect()
    assert jobs.dim_customer(spark, odd_dir).count() > 0
    assert jobs.dim_account(spark, odd_dir).count() > 0
    checks = {(r.table_name, r.column_name): r.bad_values
              for r in jobs.raw_value_check(spark, odd_dir).collect()}
    assert checks[("bank_transactions", "amount")] > 0
