"""Branch targets against actuals.

Facts are aggregated to (month, branch) or (month, region) before they meet
the targets, so the joins here are between two small aggregated tables; the
targets table is branches x months and does not grow with transactions.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bankmart.constants import DISBURSEMENT_TYPES, LOAN_PRODUCTS, REVENUE_TYPES, UNKNOWN
from bankmart.functions import is_revenue, month_key, ratio, revenue_amount, sum_money, try_parse_date
from bankmart.plans.reports import targets_as_decimal
from bankmart.plans.star import current_accounts, current_customers, fact_count



def _zero() -> "F.Column":
    return F.lit(0).cast("decimal(22,2)")


def _monthly_revenue_by(fact: DataFrame, key: str, revenue_types=REVENUE_TYPES) -> DataFrame:
    return (fact.filter(is_revenue(F.col("type"), revenue_types))
                .groupBy(month_key(F.col("date")).alias("month"), key)
                .agg(sum_money(F.col("amount")).alias("_actual")))


def _pct(actual: str, target: str) -> "F.Column":
    return ratio(F.col(actual), F.col(target), 1, scale=100)


def branch_revenue_vs_target(fact: DataFrame, branch_targets: DataFrame,
                             revenue_types=REVENUE_TYPES) -> DataFrame:
    """Each branch's own monthly revenue against its own target, one row per target row."""
    targets = targets_as_decimal(branch_targets)
    actual = _monthly_revenue_by(fact, "branch", revenue_types)
    joined = targets.join(actual, ["month", "branch"], "left")
    revenue = F.coalesce(F.col("_actual"), _zero())
    return joined.select(
        "month", "branch", "region", revenue.alias("actual_revenue"), "revenue_target",
        ratio(revenue, F.col("revenue_target"), 1, scale=100).alias("achievement_pct"),
        (revenue - F.col("revenue_target")).cast("decimal(22,2)").alias("variance"))


def bank_revenue_vs_total_target(monthly: DataFrame, branch_targets: DataFrame) -> DataFrame:
    """Whole-bank revenue of each target month against the sum of all branch targets."""
    totals = (targets_as_decimal(branch_targets).groupBy("month")
              .agg(F.sum("revenue_target").cast("decimal(22,2)").alias("total_target"),
                   F.count(F.lit(1)).alias("branches")))
    joined = totals.join(monthly.select("month", "total_revenue"), "month", "left")
    revenue = F.coalesce(F.col("total_revenue"), _zero())
    return joined.select(
        "month", revenue.alias("actual_revenue"), "total_target",
        ratio(revenue, F.col("total_target"), 1, scale=100).alias("achievement_pct"),
        (revenue - F.col("total_target")).cast("decimal(22,2)").alias("variance"),
        "branches")


def regional_revenue_vs_target(fact: DataFrame, branch_targets: DataFrame,
                               revenue_types=REVENUE_TYPES) -> DataFrame:
    """Each region's monthly revenue against the summed targets of its branches."""
    targets = (targets_as_decimal(branch_targets).groupBy("month", "region")
               .agg(F.sum("revenue_target").cast("decimal(22,2)").alias("region_target")))
    actual = _monthly_revenue_by(fact, "region", revenue_types)
    joined = targets.join(actual, ["month", "region"], "left")
    revenue = F.coalesce(F.col("_actual"), _zero())
    return joined.select(
        "month", "region", revenue.alias("actual_revenue"), "region_target",
        ratio(revenue, F.col("region_target"), 1, scale=100).alias("achievement_pct"),
        (revenue - F.col("region_target")).cast("decimal(22,2)").alias("variance"))


def ytd_branch_revenue_vs_target(fact: DataFrame, branch_targets: DataFrame,
                                 revenue_types=REVENUE_TYPES) -> DataFrame:
    """Year-to-date revenue of each branch against its year-to-date target, per target row.

    Monthly branch revenue and the target rows are outer-joined on (month,
    branch), then running sums per (branch, year) over the months run on that
    small table, so revenue of a month without a target still counts.
    """
    targets = targets_as_decimal(branch_targets).select(
        "month", "branch", F.lit(True).alias("_is_target"), "revenue_target")
    actual = _monthly_revenue_by(fact, "branch", revenue_types)
    months = targets.join(actual, ["month", "branch"], "full")
    window = (Window.partitionBy("branch", F.substring("month", 1, 4)).orderBy("month")
                    .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    running = months.select(
        "month", "branch", "_is_target",
        F.sum(F.coalesce(F.col("_actual"), _zero())).over(window).cast("decimal(22,2)")
        .alias("ytd_revenue"),
        F.sum(F.coalesce(F.col("revenue_target"), _zero())).over(window).cast("decimal(22,2)")
        .alias("ytd_target"))
    return (running.filter(F.col("_is_target"))
                   .select("month", "branch", "ytd_revenue", "ytd_target",
                           _pct("ytd_revenue", "ytd_target").alias("ytd_achievement_pct")))


def new_accounts_vs_target(accounts: DataFrame, customers: DataFrame,
                           branch_targets: DataFrame) -> DataFrame:
    """Accounts opened per branch and month (by current records) against the target."""
    opened = (current_accounts(accounts)
              .select("account_id", "customer_id",
                      month_key(try_parse_date(F.col("open_date"))).alias("month"))
              .filter(F.col("month").isNotNull()))
    branches = current_customers(customers).select("customer_id", "branch")
    counted = (opened.join(branches, "customer_id", "inner")
                     .groupBy("month", "branch")
                     .agg(F.count_distinct("account_id").alias("_opened")))
    targets = targets_as_decimal(branch_targets)
    joined = targets.join(counted, ["month", "branch"], "left")
    opened_count = F.coalesce(F.col("_opened"), F.lit(0)).cast("bigint")
    return joined.select(
        "month", "branch", opened_count.alias("new_accounts"), "new_accounts_target",
        ratio(opened_count, F.col("new_accounts_target"), 1, scale=100)
        .alias("achievement_pct"))


def loan_disbursement_vs_target(fact: DataFrame, branch_targets: DataFrame,
                                loan_products=LOAN_PRODUCTS,
                                disbursement_types=DISBURSEMENT_TYPES) -> DataFrame:
    """Loan money paid out per branch and month against the disbursement target.

    A disbursement is a fact row on a loan product (personal loan or mortgage
    by default) whose type moves money out of the account (withdrawal or
    transfer by default); its amount counts for the customer's branch in the
    booking month. One row per target row; 0.00 when nothing was disbursed.
    """
    disbursed = (fact.filter(F.col("product").isin(*loan_products)
                             & F.col("type").isin(*disbursement_types))
                     .groupBy(month_key(F.col("date")).alias("month"), "branch")
                     .agg(sum_money(F.col("amount")).alias("_disbursed"),
                          fact_count(fact).alias("_loans")))
    targets = targets_as_decimal(branch_targets)
    joined = targets.join(disbursed, ["month", "branch"], "left")
    amount = F.coalesce(F.col("_disbursed"), _zero())
    return joined.select(
        "month", "branch", "region",
        amount.alias("disbursed_amount"),
        F.coalesce(F.col("_loans"), F.lit(0)).cast("bigint").alias("disbursements"),
        F.col("loan_disbursement_target").cast("decimal(22,2)").alias("loan_disbursement_target"),
        ratio(amount, F.col("loan_disbursement_target"), 1, scale=100).alias("achievement_pct"),
        (amount - F.col("loan_disbursement_target")).cast("decimal(22,2)").alias("variance"))


def target_coverage_check(fact: DataFrame, branch_targets: DataFrame,
                          revenue_types=REVENUE_TYPES) -> DataFrame:
    """Branch-months with fact rows (known branch) but no target row."""
    activity = (fact.filter(F.col("branch").isNotNull() & (F.col("branch") != UNKNOWN))
                    .groupBy(month_key(F.col("date")).alias("month"), "branch")
                    .agg(fact_count(fact).alias("fact_rows"),
                         sum_money(revenue_amount(F.col("type"), F.col("amount"), revenue_types))
                         .alias("revenue")))
    keys = branch_targets.select("month", "branch")
    return activity.join(keys, ["month", "branch"], "left_anti")
