"""Star schema builders: three dimensions, the transaction fact and the monthly rollup.

Inputs are the raw text tables as returned by ``bankmart.sources.load_raw``;
newest records follow their stored row order. Values the refresh depends on are parsed
strictly, so a bad value fails the job instead of turning into NULL.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankmart.constants import AS_OF, FAILED_STATUS, REVENUE_TYPES
from bankmart.functions import (
    age_group,
    balance_band,
    day_name,
    is_weekend,
    is_revenue,
    iso_week,
    iso_weekday,
    month_key,
    month_name,
    parse_date,
    parse_decimal,
    parse_double,
    parse_int,
    parse_money,
    quarter_label,
    revenue_amount,
    strip_text,
    sum_money,
    tenure_band,
    try_parse_date,
)
from bankmart.operators import latest_per_key, lookup
from bankmart.schemas import RAW_COLUMNS


def current_accounts(accounts: DataFrame) -> DataFrame:
    """Newest record of each account id, in stored row order; all columns as text."""
    return latest_per_key(accounts, "account_id").select(*RAW_COLUMNS["accounts"])


def current_customers(customers: DataFrame) -> DataFrame:
    """Newest record of each customer id, in stored row order; all columns as text."""
    return latest_per_key(customers, "customer_id").select(*RAW_COLUMNS["customers"])


def dim_customer(customers: DataFrame, as_of=AS_OF) -> DataFrame:
    """One row per customer record (repeats kept, name dropped).

    Segment loses outer white space of any kind; age group and tenure band
    come from the integer age and the days from joining to ``as_of``.
    """
    age = parse_int(F.col("age"), "customers.age")
    join_date = parse_date(F.col("join_date"), "customers.join_date")
    tenure = F.datediff(F.lit(as_of), join_date)
    return customers.select(
        "customer_id",
        strip_text(F.col("segment")).alias("segment"),
        age.alias("age"),
        age_group(age).alias("age_group"),
        "region",
        "branch",
        join_date.alias("join_date"),
        tenure.alias("tenure_days"),
        tenure_band(tenure).alias("tenure_band"),
    )


def dim_account(accounts: DataFrame) -> DataFrame:
    """One row per account record (repeats kept).

    The balance is rounded half away from zero to 2 places, but banded on its
    unrounded value; an invalid open date becomes NULL.
    """
    exact_balance = parse_decimal(F.col("balance"), "accounts.balance")
    return accounts.select(
        "account_id",
        "customer_id",
        "product",
        F.round(exact_balance, 2).cast("decimal(18,2)").alias("balance"),
        balance_band(exact_balance).alias("balance_band"),
        parse_double(F.col("interest_rate"), "accounts.interest_rate").alias("interest_rate"),
        try_parse_date(F.col("open_date")).alias("open_date"),
        "status",
    )


def calendar_attributes(date: str = "date") -> list:
    """The calendar columns of ``dim_date`` for a date column."""
    d = F.col(date)
    return [
        d.alias("date"),
        F.year(d).alias("year"),
        quarter_label(d).alias("quarter"),
        F.month(d).alias("month"),
        month_name(d).alias("month_name"),
        iso_week(d).alias("week"),
        iso_weekday(d).alias("day_of_week"),
        day_name(d).alias("day_name"),
        is_weekend(d).alias("is_weekend"),
    ]


def dim_date(transactions: DataFrame) -> DataFrame:
    """Calendar attributes of every distinct booking date, failed rows included, by date.

    Dates are made distinct before the attributes are derived, so the
    expensive formatting runs once per day, not once per transaction.
    """
    dates = transactions.select(
        parse_date(F.col("date"), "bank_transactions.date").alias("date")
    ).distinct()
    return dates.select(*calendar_attributes("date")).orderBy("date")


def kept_transactions(transactions: DataFrame, failed_status: str = FAILED_STATUS) -> DataFrame:
    """Rows whose status is not exactly the failed status (NULL and look-alikes stay)."""
    return transactions.filter(~F.col("status").eqNullSafe(failed_status))


def fact_core(transactions: DataFrame, failed_status: str = FAILED_STATUS,
              check_failed: bool = False) -> DataFrame:
    """Fact rows before the lookups: kept records with typed date and amount.

    The failed filter runs first, so a failed row's junk amount is never
    parsed. Because the lookups never add or drop rows, every aggregate that
    does not use product, region, branch or segment can start here and skip
    both lookup joins (two shuffles of the transaction table). With
    ``check_failed`` the dates of failed rows are checked too, which keeps the
    filter from being pushed into the scan.
    """
    date = parse_date(F.col("date"), "bank_transactions.date")
    if check_failed:
        failed = F.col("status").eqNullSafe(failed_status)
        kept = transactions.filter(F.when(failed, date.isNull()).otherwise(F.lit(True)))
    else:
        kept = kept_transactions(transactions, failed_status)
    return kept.select(
        "transaction_id",
        date.alias("date"),
        "account_id",
        "customer_id",
        "type",
        parse_money(F.col("amount"), "bank_transactions.amount").alias("amount"),
        "channel",
        "status",
    )


ACCOUNT_ATTRIBUTES = ("product",)
CUSTOMER_ATTRIBUTES = ("region", "branch", "segment")


def fact_with(transactions: DataFrame, accounts: DataFrame, customers: DataFrame,
              attributes, failed_status: str = FAILED_STATUS, check_failed: bool = False) -> DataFrame:
    """Fact rows with only the looked-up ``attributes`` a query needs.

    ``attributes`` is a subset of product (from the account's newest record)
    and region, branch, segment (from the customer's newest record). A lookup
    whose attributes are all unused is skipped, which saves a join, and at
    scale a shuffle of the transaction table. The lookups never add or drop
    rows, so the rows are those of ``fact_transactions``. ``check_failed`` is that
    of ``fact_core``.
    """
    attributes = list(attributes)
    unknown = set(attributes) - set(ACCOUNT_ATTRIBUTES) - set(CUSTOMER_ATTRIBUTES)
    if unknown:
        raise ValueError(f"not a looked-up fact column: {sorted(unknown)}")
    return _looked_up(fact_core(transactions, failed_status, check_failed), accounts, customers, attributes)


def _looked_up(rows: DataFrame, accounts: DataFrame, customers: DataFrame, attributes) -> DataFrame:
    from_account = [c for c in ACCOUNT_ATTRIBUTES if c in attributes]
    from_customer = [c for c in CUSTOMER_ATTRIBUTES if c in attributes]
    if from_account:
        rows = lookup(rows, current_accounts(accounts), "account_id", from_account)
    if from_customer:
        rows = lookup(rows, current_customers(customers), "customer_id", from_customer)
    return rows


def summed_facts(transactions: DataFrame, accounts: DataFrame, customers: DataFrame, attributes, by=(),
                 failed_status: str = FAILED_STATUS, revenue_types=REVENUE_TYPES) -> DataFrame:
    """Facts summed by the ids that ``attributes`` are looked up with, and by ``by``, before the lookups.

    For reports that add up amounts and count facts or customers. They can read the result like
    the fact: ``amount`` holds sums and ``facts`` how many rows a sum stands for (see ``fact_count``). ``by``
    may name ``month`` (then ``date`` is its first day), ``channel`` and ``type``. Without ``type``, revenue and
    other types stay apart and one type stands for each side. An account or customer with very many
    transactions so reaches the lookups as a few rows.
    """
    keys = [key for key, known in (("account_id", ACCOUNT_ATTRIBUTES), ("customer_id", CUSTOMER_ATTRIBUTES))
            if set(known) & set(attributes)]
    keys += [F.trunc("date", "month").alias("date") if name == "month" else F.col(name) for name in by if name != "type"]
    side = F.col("type") if "type" in by else is_revenue(F.col("type"), revenue_types)
    sums = (fact_core(transactions, failed_status).groupBy(*keys, side.alias("_side"))
            .agg(F.min("type").alias("type"), sum_money(F.col("amount")).alias("amount"), F.count(F.lit(1)).alias("facts"))
            .drop("_side"))
    return _looked_up(sums, accounts, customers, attributes)


def fact_count(fact: DataFrame) -> "F.Column":
    """The number of facts in a group, whether ``fact`` holds single facts or sums of them."""
    return F.sum("facts") if "facts" in fact.columns else F.count(F.lit(1))


def fact_transactions(transactions: DataFrame, accounts: DataFrame, customers: DataFrame,
                      failed_status: str = FAILED_STATUS) -> DataFrame:
    """One fact row per transaction record that did not fail, with looked-up attributes.

    Product comes from the account's newest record, region, branch and
    segment (untrimmed) from the transaction customer's newest record; a miss
    gives 'Unknown'. A booking date that does not parse fails the job, also on a
    failed transaction.
    """
    rows = fact_with(transactions, accounts, customers,
                     ACCOUNT_ATTRIBUTES + CUSTOMER_ATTRIBUTES, failed_status, check_failed=True)
    return rows.select(
        "transaction_id", "date", "account_id", "customer_id", "product", "type",
        "amount", "channel", "status", "region", "branch", "segment",
    )


def active_customer_count(customer_id: str = "customer_id") -> "F.Column":
    """Distinct customer ids, a NULL id counting as one further value."""
    c = F.col(customer_id)
    return F.count_distinct(c) + F.max(F.when(c.isNull(), 1).otherwise(0))


def fact_monthly_kpis(fact: DataFrame, revenue_types=REVENUE_TYPES) -> DataFrame:
    """Revenue, transaction count and active customers per calendar month of the fact, by month."""
    return (fact.groupBy(month_key(F.col("date")).alias("month"))
                .agg(sum_money(revenue_amount(F.col("type"), F.col("amount"), revenue_types))
                     .alias("total_revenue"),
                     F.count(F.lit(1)).alias("total_transactions"),
                     active_customer_count().cast("bigint").alias("active_customers"))
                .orderBy("month"))
