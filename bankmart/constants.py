"""Business constants shared by the builders and reports.

Each one is also a keyword parameter of the functions that use it, so a
caller can override it; these are the defaults.
"""

import datetime

# Transaction types that count as revenue, matched exactly (case and spaces count).
REVENUE_TYPES = ("Deposit", "Loan Payment", "Fee", "Interest")

# The only status text that marks a transaction as failed and drops it from the fact.
FAILED_STATUS = "Failed"

# Reference date for customer tenure.
AS_OF = datetime.date(2024, 1, 1)

# Label used when a fact lookup finds no matching account or customer.
UNKNOWN = "Unknown"

# Age groups: upper bound (inclusive) and label; ages above the last bound are "60+".
AGE_GROUPS = ((25, "18-25"), (40, "26-40"), (60, "41-60"))
AGE_GROUP_TOP = "60+"

# Tenure bands: upper bound in days (exclusive) and label; the rest are loyal.
TENURE_BANDS = ((365, "New (<1yr)"), (1095, "Growing (1-3yr)"))
TENURE_BAND_TOP = "Loyal (3yr+)"

# Balance bands: upper bound (exclusive) on the unrounded balance and label.
BALANCE_BANDS = ((0, "Negative"), (5000, "<5k"), (50000, "<50k"))
BALANCE_BAND_TOP = "50k+"

# Names of the four data-quality checks, in report order.
CHECK_NULL_CUSTOMER = "Null customer_id in transactions"
CHECK_ORPHAN_ACCOUNT = "Orphaned account_id"
CHECK_NEGATIVE_AMOUNT = "Negative amounts"
CHECK_DUPLICATE_ID = "Duplicate transaction_ids"
QUALITY_CHECKS = (
    CHECK_NULL_CUSTOMER,
    CHECK_ORPHAN_ACCOUNT,
    CHECK_NEGATIVE_AMOUNT,
    CHECK_DUPLICATE_ID,
)

# Products whose disbursements count against the loan disbursement target.
LOAN_PRODUCTS = ("Personal Loan", "Mortgage")

# Transaction types that pay money out of a loan account, i.e. disburse the loan.
DISBURSEMENT_TYPES = ("Withdrawal", "Transfer")

# Transaction types that move money into and out of the bank, for the net-flow report.
INFLOW_TYPES = ("Deposit",)
OUTFLOW_TYPES = ("Withdrawal",)
