"""The nine KPI reports over the star schema.

Each takes star tables (DataFrames shaped like ``bankmart.schemas``) and the
raw branch targets, and returns a lazy DataFrame in report order. Reports that
join facts to the customer dimension aggregate the facts per customer first,
so a customer with a tenth of all transactions is one row by the time it is
shuffled to the join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankmart.constants import QUALITY_CHECKS, REVENUE_TYPES
from bankmart.functions import is_revenue, parse_money, ratio, sum_money
from bankmart.operators import previous_value, share_within, spread_join
from bankmart.plans.star import fact_count


def targets_as_decimal(branch_targets: DataFrame) -> DataFrame:
    """Branch targets with revenue and loan targets as decimal(18,2), new accounts as int."""
    return branch_targets.select(
        "month", "branch", "region",
        parse_money(F.col("revenue_target"), "branch_targets.revenue_target")
        .alias("revenue_target"),
        parse_money(F.col("new_accounts_target"), "branch_targets.new_accounts_target")
        .cast("int").alias("new_accounts_target"),
        parse_money(F.col("loan_disbursement_target"),
                    "branch_targets.loan_disbursement_target")
        .alias("loan_disbursement_target"),
    )


def revenue_facts(fact: DataFrame, revenue_types=REVENUE_TYPES) -> DataFrame:
    return fact.filter(is_revenue(F.col("type"), revenue_types))


def revenue_vs_target(monthly: DataFrame, branch_targets: DataFrame) -> DataFrame:
    """Whole-bank revenue of each month against each distinct branch target of that month.

    Joins on month alone and has no branch column, so equal targets of one
    month collapse into one row; months without targets drop out.
    """
    targets = targets_as_decimal(branch_targets).select("month", "revenue_target")
    pairs = (monthly.select("month", F.col("total_revenue").alias("actual_revenue"))
                    .join(targets, "month", "inner")
                    .distinct())
    return (pairs.select(
                "month", "actual_revenue", "revenue_target",
                ratio(F.col("actual_revenue"), F.col("revenue_target"), 1, scale=100)
                .alias("achievement_pct"),
                (F.col("actual_revenue") - F.col("revenue_target")).cast("decimal(22,2)")
                .alias("variance"))
            .orderBy("month", "revenue_target"))


def revenue_by_product_channel(fact: DataFrame, revenue_types=REVENUE_TYPES) -> DataFrame:
    """Revenue transactions counted, summed and averaged per product and channel."""
    return (revenue_facts(fact, revenue_types)
            .groupBy("product", "channel")
            .agg(fact_count(fact).alias("transaction_count"),
                 sum_money(F.col("amount")).alias("total_amount"))
            .withColumn("avg_transaction_value",
                        ratio(F.col("total_amount"), F.col("transaction_count"), 2))
            .orderBy(F.desc("total_amount"), F.asc_nulls_last("product"),
                     F.asc_nulls_last("channel")))


def facts_per_customer(fact: DataFrame, revenue_only: bool = False,
                       revenue_types=REVENUE_TYPES) -> DataFrame:
    """Transaction count and value per non-NULL customer id (map-side pre-aggregated)."""
    rows = revenue_facts(fact, revenue_types) if revenue_only else fact
    return (rows.filter(F.col("customer_id").isNotNull())
                .groupBy("customer_id")
                .agg(F.count(F.lit(1)).alias("n"), sum_money(F.col("amount")).alias("value")))


def _pairs_with_dimension(fact: DataFrame, dim_customer: DataFrame, revenue_only=False,
                          revenue_types=REVENUE_TYPES) -> DataFrame:
    """Per-customer fact totals joined to every dimension row of that customer.

    Equivalent to joining each fact row to each dimension row of its customer
    and aggregating the pairs, since a customer's k dimension rows each
    receive all of its facts.
    """
    per_customer = facts_per_customer(fact, revenue_only, revenue_types)
    return per_customer.join(dim_customer, "customer_id", "inner")


def segment_analysis(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Transacting customers, pair count and value of all types by segment and tenure band."""
    pairs = _pairs_with_dimension(fact, dim_customer)
    return (pairs.groupBy("segment", "tenure_band")
                 .agg(F.count_distinct("customer_id").alias("customer_count"),
                      F.sum("n").alias("total_transactions"),
                      F.sum("value").cast("decimal(22,2)").alias("total_value"))
                 .withColumn("avg_transaction_value",
                             ratio(F.col("total_value"), F.col("total_transactions"), 2))
                 .orderBy(F.desc("total_value"), F.asc_nulls_last("segment"),
                          F.asc_nulls_last("tenure_band")))


def regional_performance(fact: DataFrame, revenue_types=REVENUE_TYPES) -> DataFrame:
    """Revenue transactions per fact region: customers, count, revenue and mean value."""
    return (revenue_facts(fact, revenue_types)
            .groupBy("region")
            .agg(F.count_distinct("customer_id").alias("active_customers"),
                 fact_count(fact).alias("total_transactions"),
                 sum_money(F.col("amount")).alias("total_revenue"))
            .withColumn("avg_tx_value",
                        ratio(F.col("total_revenue"), F.col("total_transactions"), 2))
            .orderBy(F.desc("total_revenue"), F.asc_nulls_last("region")))


def channel_mix(fact: DataFrame) -> DataFrame:
    """Each channel's share of all fact rows, with its summed amount.

    The share's window spans the aggregated channels only, a handful of rows.
    """
    per_channel = (fact.groupBy("channel")
                       .agg(F.count(F.lit(1)).alias("transactions"),
                            sum_money(F.col("amount")).alias("total_amount")))
    return (per_channel.select(
                "channel", "transactions",
                share_within(F.col("transactions")).alias("channel_share_pct"),
                "total_amount")
            .orderBy(F.desc("transactions"), F.asc_nulls_last("channel")))


def top_customers(fact: DataFrame, dim_customer: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customer groups (id, segment, region, tenure band) with the largest value."""
    pairs = _pairs_with_dimension(fact, dim_customer)
    keys = ["customer_id", "segment", "region", "tenure_band"]
    grouped = (pairs.groupBy(*keys)
                    .agg(F.sum("n").alias("total_transactions"),
                         F.sum("value").cast("decimal(22,2)").alias("total_value")))
    return (grouped.withColumn("avg_tx_value",
                               ratio(F.col("total_value"), F.col("total_transactions"), 2))
                   .orderBy(F.desc("total_value"), *[F.asc_nulls_last(c) for c in keys])
                   .limit(k))


def mom_growth(monthly: DataFrame) -> DataFrame:
    """Revenue growth over the previous month present in the monthly rollup."""
    with_prev = monthly.select(
        "month", "total_revenue",
        previous_value("total_revenue", "month").alias("prev_month_revenue"))
    return (with_prev.withColumn(
                "mom_growth_pct",
                ratio(F.col("total_revenue") - F.col("prev_month_revenue"),
                      F.col("prev_month_revenue"), 2, scale=100, precision=20))
            .orderBy("month"))


def account_status_summary(dim_account: DataFrame) -> DataFrame:
    """Accounts, total and mean balance by product and status, every account row."""
    return (dim_account.groupBy("product", "status")
            .agg(F.count(F.lit(1)).alias("account_count"),
                 sum_money(F.col("balance")).alias("total_balance"))
            .withColumn("avg_balance", ratio(F.col("total_balance"), F.col("account_count"), 2))
            .orderBy(F.asc_nulls_last("product"), F.asc_nulls_last("status")))


def data_quality_report(fact: DataFrame, dim_account: DataFrame) -> DataFrame:
    """Four counts on the fact, one row each in fixed order, rejecting nothing.

    Facts are counted per account before the accounts are checked, so an account
    with very many transactions reaches that join as one row.
    """
    known = dim_account.select(F.col("account_id").alias("_known_account")).distinct()
    per_account = fact.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("customer_id").isNull()).alias("no_customer"),
        F.count_if(F.col("amount") < 0).alias("negative"))
    flagged = spread_join(per_account, known, "account_id", "_known_account", "left")

    def total(column) -> "F.Column":
        return F.coalesce(F.sum(column), F.lit(0))

    sums = flagged.agg(
        total("no_customer").alias("c0"),
        total(F.when(F.col("_known_account").isNull(), F.col("n"))).alias("c1"),
        total("negative").alias("c2"), total("n").alias("facts"))
    ids = fact.agg(F.count_distinct("transaction_id").alias("ids"))
    counts = sums.join(F.broadcast(ids)).withColumn("c3", F.col("facts") - F.col("ids"))
    rows = ", ".join(f"{i}, '{name}', c{i}" for i, name in enumerate(QUALITY_CHECKS))
    return (counts.selectExpr(f"stack({len(QUALITY_CHECKS)}, {rows}) as (position, check_name, issues)")
                  .orderBy("position")
                  .select("check_name", F.col("issues").cast("bigint").alias("issues")))
