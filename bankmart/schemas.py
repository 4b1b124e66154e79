"""Column lists of the raw tables and schemas of the star tables."""

from pyspark.sql import types as T

# The tables of a full refresh.
RAW_TABLES = ("customers", "accounts", "bank_transactions", "branch_targets")

# Raw tables arrive as text; these are their columns in delivery order.
RAW_COLUMNS = {
    "customers": (
        "customer_id", "name", "segment", "age", "region", "branch", "join_date",
    ),
    "accounts": (
        "account_id", "customer_id", "product", "balance", "interest_rate",
        "open_date", "status",
    ),
    "bank_transactions": (
        "transaction_id", "date", "account_id", "customer_id", "type", "amount",
        "channel", "status",
    ),
    "branch_targets": (
        "month", "branch", "region", "revenue_target", "new_accounts_target",
        "loan_disbursement_target",
    ),
    "transaction_times": ("transaction_id", "time", "branch"),
    "account_closures": (
        "account_id", "customer_id", "product", "open_date", "close_date", "reason",
    ),
}

MONEY = T.DecimalType(18, 2)
MONEY_TOTAL = T.DecimalType(22, 2)
PCT_1 = T.DecimalType(20, 1)
PCT_2 = T.DecimalType(20, 2)


def _schema(*fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


S = T.StringType()

DIM_CUSTOMER = _schema(
    ("customer_id", S), ("segment", S), ("age", T.IntegerType()), ("age_group", S),
    ("region", S), ("branch", S), ("join_date", T.DateType()),
    ("tenure_days", T.IntegerType()), ("tenure_band", S),
)

DIM_ACCOUNT = _schema(
    ("account_id", S), ("customer_id", S), ("product", S), ("balance", MONEY),
    ("balance_band", S), ("interest_rate", T.DoubleType()), ("open_date", T.DateType()),
    ("status", S),
)

DIM_DATE = _schema(
    ("date", T.DateType()), ("year", T.IntegerType()), ("quarter", S),
    ("month", T.IntegerType()), ("month_name", S), ("week", T.IntegerType()),
    ("day_of_week", T.IntegerType()), ("day_name", S), ("is_weekend", S),
)

FACT_TRANSACTIONS = _schema(
    ("transaction_id", S), ("date", T.DateType()), ("account_id", S), ("customer_id", S),
    ("product", S), ("type", S), ("amount", MONEY), ("channel", S), ("status", S),
    ("region", S), ("branch", S), ("segment", S),
)

FACT_MONTHLY_KPIS = _schema(
    ("month", S), ("total_revenue", MONEY_TOTAL), ("total_transactions", T.LongType()),
    ("active_customers", T.LongType()),
)

STAR_SCHEMAS = {
    "dim_customer": DIM_CUSTOMER,
    "dim_account": DIM_ACCOUNT,
    "dim_date": DIM_DATE,
    "fact_transactions": FACT_TRANSACTIONS,
    "fact_monthly_kpis": FACT_MONTHLY_KPIS,
}

STAR_TABLES = tuple(STAR_SCHEMAS)
