"""Account analytics over the newest record of each account."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankmart.functions import (
    balance_band,
    parse_date,
    parse_decimal,
    ratio,
    strip_text,
    sum_money,
)
from bankmart.operators import lookup, spread_join
from bankmart.plans.star import current_accounts, current_customers


def _current_balances(accounts: DataFrame) -> DataFrame:
    exact = parse_decimal(F.col("balance"), "accounts.balance")
    return current_accounts(accounts).select(
        "account_id", "customer_id", "product", "interest_rate", "status",
        F.round(exact, 2).cast("decimal(18,2)").alias("balance"),
        balance_band(exact).alias("balance_band"))


def balance_band_summary(accounts: DataFrame) -> DataFrame:
    """Current accounts and balances by product and balance band."""
    return (_current_balances(accounts)
            .groupBy("product", "balance_band")
            .agg(F.count(F.lit(1)).alias("accounts"),
                 sum_money(F.col("balance")).alias("total_balance"),
                 F.min("balance").alias("min_balance"),
                 F.max("balance").alias("max_balance")))


def product_holdings(accounts: DataFrame) -> DataFrame:
    """Customers by how many current accounts and distinct products they hold."""
    per_owner = (current_accounts(accounts)
                 .filter(F.col("customer_id").isNotNull())
                 .groupBy("customer_id")
                 .agg(F.count(F.lit(1)).alias("accounts_held"),
                      F.count_distinct("product").alias("products_held")))
    return (per_owner.groupBy("accounts_held", "products_held")
                     .agg(F.count(F.lit(1)).alias("customers")))


def interest_rate_by_product(accounts: DataFrame) -> DataFrame:
    """Minimum, maximum and mean interest rate of current accounts per product.

    The mean is taken over exact decimals and converted at the end, so it does
    not depend on the order in which partitions are summed.
    """
    rate = parse_decimal(F.col("interest_rate"), "accounts.interest_rate")
    current = current_accounts(accounts).select("product", rate.alias("rate"))
    return (current.groupBy("product")
                   .agg(F.count(F.lit(1)).alias("accounts"),
                        F.min("rate").cast("double").alias("min_rate"),
                        F.max("rate").cast("double").alias("max_rate"),
                        (F.sum("rate") / F.count(F.lit(1))).cast("double").alias("avg_rate")))


def dormant_account_activity(fact: DataFrame, accounts: DataFrame,
                             dormant_status: str = "Dormant") -> DataFrame:
    """Fact activity per account whose current status is exactly dormant."""
    dormant = (current_accounts(accounts)
               .filter(F.col("status") == dormant_status)
               .select("account_id"))
    per_account = (fact.filter(F.col("account_id").isNotNull())
                       .groupBy("account_id")
                       .agg(F.count(F.lit(1)).alias("transactions"),
                            sum_money(F.col("amount")).alias("total_amount"),
                            F.min("date").alias("first_date"),
                            F.max("date").alias("last_date")))
    return per_account.join(dormant, "account_id", "left_semi")


def account_owner_mismatch(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Transaction rows (failed included) booked to a customer other than the account's owner."""
    # Transactions stream past a hash table of the owners, so no task sorts those of a busy account.
    owners = current_accounts(accounts).select(
        F.col("account_id").alias("_owner_account"),
        F.col("customer_id").alias("owner_customer_id")).hint("shuffle_hash")
    return (spread_join(transactions, owners, "account_id", "_owner_account", "inner")
            .filter(F.col("customer_id").isNotNull()
                    & F.col("owner_customer_id").isNotNull()
                    & (F.col("customer_id") != F.col("owner_customer_id")))
            .select("transaction_id",
                    parse_date(F.col("date"), "bank_transactions.date").alias("date"),
                    "account_id", "customer_id", "owner_customer_id"))



def segment_balance_summary(accounts: DataFrame, customers: DataFrame) -> DataFrame:
    """Current accounts and balances per owner segment and product.

    Each account counts once, by its newest record, with its balance rounded
    to 2 places. The owner's newest customer record gives the segment, with
    outer white space removed; an account whose owner is NULL or has no
    customer record is 'Unknown'. Accounts are summed per (owner, product)
    before the owner lookup, so a customer holding a large share of all
    accounts reaches the join as a handful of rows.
    """
    per_owner = (_current_balances(accounts)
                 .groupBy("customer_id", "product")
                 .agg(F.count(F.lit(1)).alias("accounts"),
                      sum_money(F.col("balance")).alias("total_balance")))
    owners = current_customers(customers).select(
        "customer_id", strip_text(F.col("segment")).alias("segment"))
    with_segment = lookup(per_owner, owners, "customer_id", ["segment"])
    totals = (with_segment.groupBy("segment", "product")
                          .agg(F.sum("accounts").alias("accounts"),
                               F.sum("total_balance").cast("decimal(22,2)").alias("total_balance")))
    return totals.withColumn("avg_balance",
                             ratio(F.col("total_balance"), F.col("accounts"), 2))


def product_cross_holding(accounts: DataFrame) -> DataFrame:
    """How many customers hold both of two products, for every pair that someone holds.

    Counts come from each owner's set of products, which is short however many accounts it comes from,
    so accounts are never joined with one another.
    """
    held = (current_accounts(accounts).where(F.col("customer_id").isNotNull() & F.col("product").isNotNull())
            .groupBy("customer_id").agg(F.sort_array(F.collect_set("product")).alias("products")))
    pairs = F.flatten(F.transform("products", lambda a, i: F.transform(
        F.slice("products", i + 2, F.size("products")),
        lambda b: F.struct(a.alias("product_a"), b.alias("product_b")))))
    return (held.select(F.explode(pairs).alias("pair")).groupBy("pair.product_a", "pair.product_b")
            .agg(F.count(F.lit(1)).alias("customers")))
