"""Full refreshes from CSV files and from deliveries with unreadable values."""

import os

import pytest

from bankmart import jobs
from bankmart.plans.pipeline import read_star
from bankmart.plans.quarantine import quarantined
from bankmart.sources import load_raw
from tests.fixtures import ACCOUNTS, CUSTOMERS, TRANSACTIONS, write_delivery


def rows(df):
    return sorted(str(tuple(r)) for r in df.collect())


def test_quarantine_names_bad_columns_and_the_rest_is_loaded(spark, tmp_path):
    # Values that no column can hold; the newest record of c2 is one of them, so the older one counts.
    customers = [*CUSTOMERS[:6], ("c2", "b2", "Wealth", "young", "North", "n2", "2023-02-30"),
                 ("c7", "g", "Retail", "99999999999", "East", "e1", "2020-01-01")]
    accounts = [*ACCOUNTS, ("a5", "c1", "Mortgage", "99999999999999999999", "1", None, "Active")]
    transactions = [*TRANSACTIONS, ("t8", "2022-13-01", "a1", "c1", "Fee", None, "ATM", "Completed"),
                    ("t9", "soon", "a1", "c1", "Fee", "x", "ATM", "Failed")]
    folder = write_delivery(spark, str(tmp_path / "raw"),
                            {"customers": customers, "accounts": accounts, "bank_transactions": transactions})
    out = str(tmp_path / "star")
    for _ in range(2):  # a second run replaces the first
        audit = jobs.star_refresh_with_quarantine(spark, folder, out)
        assert {r[0]: tuple(r)[1:] for r in audit.collect()} == {
            "customers": (8, 2, 0, 6), "accounts": (6, 1, 0, 5), "bank_transactions": (10, 2, 1, 7)}
    bad = {r[0]: r.bad_columns for name in ("customers", "accounts", "bank_transactions") for r in quarantined(spark, out, name).collect()}
    assert bad == {"c2": ["age", "join_date"], "c7": ["age"], "a5": ["balance"], "t8": ["date", "amount"], "t9": ["date"]}
    facts = {r.transaction_id: r.segment for r in read_star(spark, out)["fact_transactions"].collect()}
    assert facts["t2"] == "Premium" and "t8" not in facts
