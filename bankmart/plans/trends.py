"""Time-series views of the fact: by month, quarter, day and weekday.

Every query aggregates the fact first; windows then run over the aggregated
rows (at most regions x months), never over transaction rows.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bankmart.constants import INFLOW_TYPES, OUTFLOW_TYPES, REVENUE_TYPES
from bankmart.functions import (
    day_name,
    is_revenue,
    is_weekend,
    iso_weekday,
    month_key,
    quarter_label,
    ratio,
    revenue_amount,
    strip_text,
    sum_money,
)
from bankmart.operators import calendar_lag, previous_value, share_within
from bankmart.plans.star import active_customer_count, fact_count


def _month() -> "F.Column":
    return month_key(F.col("date")).alias("month")


def _revenue(revenue_types=REVENUE_TYPES) -> "F.Column":
    return sum_money(revenue_amount(F.col("type"), F.col("amount"), revenue_types))


def _growth(current: str, previous: str) -> "F.Column":
    return ratio(F.col(current) - F.col(previous), F.col(previous), 2, scale=100, precision=20)


def branch_monthly_kpis(fact: DataFrame, revenue_types=REVENUE_TYPES) -> DataFrame:
    """Revenue, transactions and active customers per month and fact branch."""
    return (fact.groupBy(_month(), "branch")
                .agg(_revenue(revenue_types).alias("total_revenue"),
                     fact_count(fact).alias("total_transactions"),
                     active_customer_count().cast("bigint").alias("active_customers")))


def regional_mom_growth(fact: DataFrame, revenue_types=REVENUE_TYPES) -> DataFrame:
    """Revenue growth of each region over its previous month present."""
    monthly = fact.groupBy("region", _month()).agg(_revenue(revenue_types).alias("revenue"))
    with_prev = monthly.withColumn("prev_revenue",
                                   previous_value("revenue", "month", ["region"]))
    return with_prev.withColumn("growth_pct", _growth("revenue", "prev_revenue"))


def segment_monthly_revenue(fact: DataFrame, revenue_types=REVENUE_TYPES) -> DataFrame:
    """Revenue and revenue transactions per month and trimmed fact segment."""
    return (fact.filter(is_revenue(F.col("type"), revenue_types))
                .groupBy(_month(), strip_text(F.col("segment")).alias("segment"))
                .agg(sum_money(F.col("amount")).alias("revenue"),
                     fact_count(fact).alias("transactions")))


def product_monthly_revenue(fact: DataFrame, revenue_types=REVENUE_TYPES) -> DataFrame:
    """Revenue, revenue transactions and mean value per month and product."""
    grouped = (fact.filter(is_revenue(F.col("type"), revenue_types))
                   .groupBy(_month(), "product")
                   .agg(sum_money(F.col("amount")).alias("revenue"),
                        fact_count(fact).alias("transactions")))
    return grouped.withColumn("avg_value", ratio(F.col("revenue"), F.col("transactions"), 2))


def channel_monthly_mix(fact: DataFrame) -> DataFrame:
    """Each channel's share of the month's fact rows, with its summed amount."""
    grouped = (fact.groupBy(_month(), "channel")
                   .agg(F.count(F.lit(1)).alias("transactions"),
                        sum_money(F.col("amount")).alias("total_amount")))
    return grouped.select("month", "channel", "transactions",
                          share_within(F.col("transactions"), ["month"]).alias("share_pct"),
                          "total_amount")


def monthly_type_breakdown(fact: DataFrame, revenue_types=REVENUE_TYPES) -> DataFrame:
    """Count and value per month and recorded type, flagging the revenue types."""
    grouped = (fact.groupBy(_month(), "type")
                   .agg(F.count(F.lit(1)).alias("transactions"),
                        sum_money(F.col("amount")).alias("total_amount")))
    return grouped.withColumn("is_revenue", is_revenue(F.col("type"), revenue_types))


def quarterly_revenue(fact: DataFrame, revenue_types=REVENUE_TYPES) -> DataFrame:
    """Whole-bank revenue, transactions and active customers per calendar quarter."""
    return (fact.groupBy(F.year("date").alias("year"),
                         quarter_label(F.col("date")).alias("quarter"))
                .agg(_revenue(revenue_types).alias("total_revenue"),
                     F.count(F.lit(1)).alias("total_transactions"),
                     active_customer_count().cast("bigint").alias("active_customers")))


def yoy_monthly_growth(monthly: DataFrame) -> DataFrame:
    """Revenue of each month against the same calendar month a year earlier."""
    with_last = calendar_lag(monthly.select("month", "total_revenue"), "month",
                             ["total_revenue"], 12, "_last_year")
    return with_last.select(
        "month", "total_revenue",
        F.col("total_revenue_last_year").alias("last_year_revenue"),
        _growth("total_revenue", "total_revenue_last_year").alias("yoy_growth_pct"))


def daily_totals(fact: DataFrame, revenue_types=REVENUE_TYPES) -> DataFrame:
    """Revenue and transactions per booking date (one row per date present)."""
    return (fact.groupBy("date")
                .agg(_revenue(revenue_types).alias("revenue"),
                     F.count(F.lit(1)).alias("transactions")))


def weekday_revenue(fact: DataFrame, revenue_types=REVENUE_TYPES) -> DataFrame:
    """Transactions, revenue and active dates per ISO weekday.

    Facts are first reduced to one row per date, so the calendar names are
    formatted once per day rather than once per transaction.
    """
    daily = daily_totals(fact, revenue_types)
    return (daily.groupBy(iso_weekday(F.col("date")).alias("day_of_week"),
                          day_name(F.col("date")).alias("day_name"),
                          is_weekend(F.col("date")).alias("is_weekend"))
                 .agg(F.sum("transactions").alias("transactions"),
                      F.sum("revenue").cast("decimal(22,2)").alias("revenue"),
                      F.count(F.lit(1)).alias("active_dates")))


def daily_revenue(fact: DataFrame, revenue_types=REVENUE_TYPES) -> DataFrame:
    """Revenue, transactions and distinct non-NULL customers per booking date."""
    return (fact.groupBy("date")
                .agg(_revenue(revenue_types).alias("revenue"),
                     F.count(F.lit(1)).alias("transactions"),
                     F.count_distinct("customer_id").alias("active_customers")))


def running_revenue_ytd(monthly: DataFrame) -> DataFrame:
    """Cumulative revenue of the calendar year up to each month present."""
    year = F.substring("month", 1, 4)
    window = (Window.partitionBy(year).orderBy("month")
                    .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return monthly.select("month", "total_revenue",
                          F.sum("total_revenue").over(window).cast("decimal(22,2)")
                          .alias("ytd_revenue"))


def rolling_three_month_revenue(monthly: DataFrame) -> DataFrame:
    """Revenue over each month and the two calendar months before it.

    A range window on the month's ordinal (year * 12 + month), so a missing
    calendar month adds nothing instead of shifting the window.
    """
    ordinal = (F.substring("month", 1, 4).cast("int") * 12
               + F.substring("month", 6, 2).cast("int"))
    window = Window.orderBy(ordinal).rangeBetween(-2, 0)
    return monthly.select(
        "month",
        F.sum("total_revenue").over(window).cast("decimal(22,2)").alias("rolling_revenue"),
        F.count(F.lit(1)).over(window).cast("int").alias("months_present"))


def approx_monthly_active_customers(fact: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-NULL customers per month.

    Each month keeps a fixed-size sketch, merged map-side, so the cost does
    not grow with the number of customers; ``relative_error`` is the
    sketch's standard error.
    """
    return (fact.groupBy(_month())
                .agg(F.approx_count_distinct("customer_id", relative_error)
                     .cast("double").alias("approx_active_customers")))


def amount_quantiles_by_type(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile amounts per recorded type.

    Greenwald-Khanna summaries of bounded size per type, merged map-side; the
    rank error is at most 1/``accuracy`` of the group's rows.
    """
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    grouped = fact.groupBy("type").agg(F.count(F.lit(1)).alias("transactions"),
                                       q.alias("_q"))
    return grouped.select(
        "type", "transactions",
        *[F.col("_q")[i].cast("decimal(18,2)").alias(name)
          for i, name in enumerate(["p50", "p90", "p99"])])


def _of_types(types) -> "F.Column":
    """True when the type is exactly one of ``types``; False otherwise, NULL included."""
    return F.coalesce(F.col("type").isin(*types), F.lit(False))


def monthly_net_flow(fact: DataFrame, inflow_types=INFLOW_TYPES,
                     outflow_types=OUTFLOW_TYPES) -> DataFrame:
    """Money paid in against money paid out, per calendar month of the fact.

    ``deposits`` sums the amounts of rows whose type is exactly one of
    ``inflow_types``, ``withdrawals`` those of ``outflow_types``; ``net_flow``
    is their difference. Other rows add nothing, so every month with fact
    rows appears (with 0.00 where it has neither kind). Ordered by month.
    """
    inflow, outflow = _of_types(inflow_types), _of_types(outflow_types)
    zero = F.lit(0).cast("decimal(18,2)")
    totals = fact.groupBy(_month()).agg(
        sum_money(F.when(inflow, F.col("amount")).otherwise(zero)).alias("deposits"),
        sum_money(F.when(outflow, F.col("amount")).otherwise(zero)).alias("withdrawals"),
        F.count_if(inflow).alias("deposit_count"),
        F.count_if(outflow).alias("withdrawal_count"))
    return (totals.select(
                "month", "deposits", "withdrawals",
                (F.col("deposits") - F.col("withdrawals")).cast("decimal(22,2)").alias("net_flow"),
                "deposit_count", "withdrawal_count")
            .orderBy("month"))


def branch_revenue_rank_monthly(fact: DataFrame, revenue_types=REVENUE_TYPES) -> DataFrame:
    """Each branch's revenue rank and share within its region, month by month.

    Revenue rows are summed per (month, region, branch) as recorded on the
    fact ('Unknown' and NULL are groups of their own). ``revenue_rank`` is 1
    for the region's largest revenue that month, equal revenues sharing a rank;
    ``region_share_pct`` is the branch's percentage of its region's revenue,
    NULL when that is 0. The windows run over the aggregated branch-months
    only, partitioned by month and region.
    """
    per_branch = (fact.filter(is_revenue(F.col("type"), revenue_types))
                      .groupBy(_month(), "region", "branch")
                      .agg(sum_money(F.col("amount")).alias("revenue"),
                           fact_count(fact).alias("transactions")))
    region_month = ["month", "region"]
    ranking = Window.partitionBy(*region_month).orderBy(F.desc("revenue"))
    return per_branch.select(
        "month", "region", "branch", "revenue", "transactions",
        F.rank().over(ranking).alias("revenue_rank"),
        share_within(F.col("revenue"), region_month).alias("region_share_pct"))


def revenue_growth_drivers(fact: DataFrame, revenue_types=REVENUE_TYPES) -> DataFrame:
    """Why revenue changed from one month present to the next: customers gained, lost, paying more or less.

    A customer's revenue of a month counts once for that month and once, as the earlier value, for the next
    one. Both meet by aggregation, without joining customers. Facts without a customer count as one.
    """
    keys = fact.groupBy(_month().alias("month"), "customer_id", is_revenue(F.col("type"), revenue_types).alias("earns"))
    per_customer = keys.agg(sum_money(F.col("amount")).alias("revenue")).withColumn(
        "revenue", F.when(F.col("earns"), F.coalesce("revenue", F.lit(0))))
    months = per_customer.groupBy("month").agg(F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(22,2)").alias("total_revenue"))
    # One row per month.
    order = Window.orderBy("month")
    months = months.select("month", "total_revenue", F.lag("total_revenue").over(order).alias("prev_month_revenue"),
                           F.lead("month").over(order).alias("next_month"))
    following = months.select(F.col("month").alias("this_month"), "next_month")
    none = F.lit(None).cast("decimal(22,2)")
    sides = F.array(F.struct(F.col("month").alias("month"), F.col("revenue").alias("now"), none.alias("before")),
                    F.struct(F.col("next_month").alias("month"), none.alias("now"), F.col("revenue").alias("before")))
    changes = (per_customer.where("earns").join(F.broadcast(following), F.col("month") == F.col("this_month"))
               .select("customer_id", F.explode(sides).alias("side")).where("side.month IS NOT NULL")
               .groupBy("side.month", "customer_id")
               .agg(F.sum("side.now").alias("now"), F.sum("side.before").alias("before")))
    now, before = F.col("now"), F.col("before")
    drivers = {
        "from_gained": F.when(before.isNull(), now),
        "from_lost": F.when(now.isNull(), -before),
        "from_increases": F.when(now > before, now - before),
        "from_decreases": F.when(now < before, now - before),
    }
    sums = changes.groupBy(F.col("month").alias("changed_month")).agg(*[F.sum(value).alias(name) for name, value in drivers.items()])
    joined = months.join(sums, F.col("month") == F.col("changed_month"), "left")
    first = F.col("prev_month_revenue").isNull()
    return joined.select("month", "total_revenue", "prev_month_revenue", *[
        F.when(~first, F.coalesce(name, F.lit(0))).cast("decimal(22,2)").alias(name) for name in drivers]).orderBy("month")
