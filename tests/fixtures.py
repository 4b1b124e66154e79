"""A small raw delivery with edge cases, written as Parquet in a known row order.

All names, ids and amounts below are made up for the tests.
"""

import os

from bankmart.schemas import RAW_COLUMNS

CUSTOMERS = [
    ("c1", "a", " Retail ", "25", "North", "n1", "2023-01-02"),
    ("c2", "b", "Premium", "26", "North", "n2", "2023-01-01"),
    ("c3", "c", "Business", "60", "South", "s1", "2021-01-02"),
    ("c4", "d", "Student", "61", None, "s1", "2021-01-01"),
    ("c5", "e", "Retail", "40", "East", "e1", "2024-01-11"),
    ("c6", "f", "Retail", "41", "East", "e1", "2020-1-1"),
    # A later record of c2 with a changed segment: the current one.
    ("c2", "b2", "Wealth", "27", "North", "n2", "2023-01-01"),
]

ACCOUNTS = [
    ("a1", "c1", "Savings Account", "-0.01", "1.5", "2020-01-01", "Active"),
    ("a2", "c2", "Credit Card", "0", "0", "2020-01-01", "Active"),
    ("a3", "c3", "Mortgage", "4999.996", "3.25", "2020-02-30", "Active"),
    ("a4", "c4", "Mortgage", "5000", "2", "2020-01-01", "Dormant"),
    # A later record of a4: the current one.
    ("a4", "c4", "Personal Loan", "50000", "5.5", "2022-1-9", "Active"),
]

TRANSACTIONS = [
    ("t1", "2022-01-01", "a1", "c1", "Deposit", "100.00", "Online", "Completed"),
    ("t2", "2022-01-03", "a2", "c2", "Withdrawal", "40.00", "ATM", None),
    ("t3", "2022-01-03", "a4", "c4", "Fee", "10.00", "Online", "Pending"),
    ("t4", "2022-02-14", "a1", "c1", "Deposit", "oops", "Online", "Failed"),
    ("t5", "2022-03-06", "a9", "c9", "Interest", "-5.00", "Phone", "Completed"),
    ("t5", "2022-3-6", "a3", None, "Loan Payment", "60.00", "Branch", "Completed"),
    ("t6", "2022-04-01", "a3", "c3", "Transfer", "500.00", "Online", "Completed"),
    ("t7", "2022-05-02", "a1", "c1", "Deposit", "20.005", "ATM", "failed"),
]

TARGETS = [
    ("2022-01", "n1", "North", "100.00", "50.0", "1000.00"),
    ("2022-01", "n2", "North", "100.00", "60.0", "1000.00"),
    ("2022-01", "s1", "South", "220.00", "70.0", "1000.00"),
    ("2022-03", "n1", "North", "0.00", "80.0", "1000.00"),
    ("2022-06", "n1", "North", "50.00", "90.0", "1000.00"),
]

TABLES = {
    "customers": CUSTOMERS,
    "accounts": ACCOUNTS,
    "bank_transactions": TRANSACTIONS,
    "branch_targets": TARGETS,
}


def schema(name: str) -> str:
    return ", ".join(f"{c} string" for c in RAW_COLUMNS[name])


def write_delivery(spark, folder: str, tables: dict = None) -> str:
    """Write each table as ``folder/<name>.parquet`` (one file, rows in list order)."""
    tables = dict(TABLES, **(tables or {}))
    for name, rows in tables.items():
        (spark.createDataFrame(rows, schema(name)).coalesce(1)
              .write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet")))
    return folder
