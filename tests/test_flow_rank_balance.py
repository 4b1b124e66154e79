"""Net flow, ranks, balances, new customers and channel shift on small deliveries, by hand.

All ids, names and amounts below are made up for the tests.
"""

from decimal import Decimal as D

from bankmart import jobs
from tests.fixtures import ACCOUNTS, write_delivery


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_monthly_net_flow(spark, tmp_path):
    folder = write_delivery(spark, str(tmp_path))
    assert rows(jobs.monthly_net_flow(spark, folder)) == [
        ("2022-01", D("100.00"), D("40.00"), D("60.00"), 1, 1),
        # Interest and a loan payment only: the month stays, with zeros.
        ("2022-03", D("0.00"), D("0.00"), D("0.00"), 0, 0),
        ("2022-04", D("0.00"), D("0.00"), D("0.00"), 0, 0),
        # A kept row whose status only looks failed counts.
        ("2022-05", D("20.01"), D("0.00"), D("20.01"), 1, 0),
    ]


RANK_TRANSACTIONS = [
    ("r1", "2022-01-05", "a1", "c1", "Deposit", "30.00", "Online", "Completed"),
    ("r2", "2022-01-06", "a2", "c2", "Fee", "30.00", "Online", "Completed"),
    ("r3", "2022-01-07", "a3", "c3", "Interest", "-10.00", "Online", "Completed"),
    ("r4", "2022-01-08", "a3", "c5", "Deposit", "5.00", "Online", "Completed"),
    ("r5", "2022-01-08", "a3", "c6", "Deposit", "0.00", "Online", "Completed"),
    ("r6", "2022-01-09", "a1", "c1", "Withdrawal", "99.00", "Online", "Completed"),
    ("r7", "2022-01-10", "a3", "c3", "Deposit", "10.00", "Online", "Pending"),
    ("r8", "2022-02-01", "a2", "c2", "Deposit", "7.50", "Online", "Completed"),
    ("r9", "2022-2-2", "a1", "c1", "Loan Payment", "2.50", "Online", "Completed"),
    ("r10", "2022-02-03", "a1", "c1", "Deposit", "1000.00", "Online", "Failed"),
]


def test_branch_revenue_rank_monthly(spark, tmp_path):
    folder = write_delivery(spark, str(tmp_path), {"bank_transactions": RANK_TRANSACTIONS})
    got = rows(jobs.branch_revenue_rank_monthly(spark, folder).orderBy("month", "region", "branch"))
    assert got == [
        ("2022-01", "East", "e1", D("5.00"), 2, 1, D("100.0")),
        # Equal revenues share a rank.
        ("2022-01", "North", "n1", D("30.00"), 1, 1, D("50.0")),
        ("2022-01", "North", "n2", D("30.00"), 1, 1, D("50.0")),
        # A region whose revenue nets to zero has no share.
        ("2022-01", "South", "s1", D("0.00"), 2, 1, None),
        ("2022-02", "North", "n1", D("2.50"), 1, 2, D("25.0")),
        ("2022-02", "North", "n2", D("7.50"), 1, 1, D("75.0")),
    ]


def test_segment_balance_summary(spark, tmp_path):
    accounts = ACCOUNTS + [
        ("a5", "c9", "Savings Account", "10.005", "1", "2020-01-01", "Active"),
        ("a6", None, "Savings Account", "-20", "1", "2020-01-01", "Active"),
        ("a7", "c1", "Savings Account", "0.02", "1", "2020-01-01", "Closed"),
    ]
    folder = write_delivery(spark, str(tmp_path), {"accounts": accounts})
    got = rows(jobs.segment_balance_summary(spark, folder).orderBy("segment", "product"))
    assert got == [
        ("Business", "Mortgage", 1, D("5000.00"), D("5000.00")),
        # Mean 0.005 rounds half away from zero.
        ("Retail", "Savings Account", 2, D("0.01"), D("0.01")),
        ("Student", "Personal Loan", 1, D("50000.00"), D("50000.00")),
        # Unknown owner and NULL owner; mean -4.995 rounds to -5.00.
        ("Unknown", "Savings Account", 2, D("-9.99"), D("-5.00")),
        ("Wealth", "Credit Card", 1, D("0.00"), D("0.00")),
    ]


def test_branch_new_customers_monthly(spark, tmp_path):
    folder = write_delivery(spark, str(tmp_path))
    got = rows(jobs.branch_new_customers_monthly(spark, folder).orderBy("month", "branch"))
    assert got == [
        # An unpadded join date ('2020-1-1') lands in its real month.
        ("2020-01", "e1", 1, 1),
        ("2021-01", "s1", 2, 2),
        # c2 counts once, by its newer record.
        ("2023-01", "n1", 1, 1),
        ("2023-01", "n2", 1, 1),
        ("2024-01", "e1", 1, 2),
    ]


def test_channel_shift_by_age_group(spark, tmp_path):
    folder = write_delivery(spark, str(tmp_path))
    got = rows(jobs.channel_shift_by_age_group(spark, folder)
               .orderBy("quarter", "age_group", "channel"))
    assert got == [
        ("2022-Q1", "18-25", "Online", 1, D("100.0")),
        # c2's newer record (age 27) decides its group.
        ("2022-Q1", "26-40", "ATM", 1, D("100.0")),
        ("2022-Q1", "60+", "Online", 1, D("100.0")),
        # An unknown customer and a NULL customer id.
        ("2022-Q1", "Unknown", "Branch", 1, D("50.0")),
        ("2022-Q1", "Unknown", "Phone", 1, D("50.0")),
        ("2022-Q2", "18-25", "ATM", 1, D("100.0")),
        ("2022-Q2", "41-60", "Online", 1, D("100.0")),
    ]
