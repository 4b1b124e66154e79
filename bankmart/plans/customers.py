"""Customer analytics: activity, retention, cohorts, value and segments.

Per-customer work is shuffled by customer id after map-side aggregation, so
a customer with a large share of the transactions arrives as one partial row
per map task, never as its raw rows.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bankmart.constants import REVENUE_TYPES
from bankmart.functions import (
    age_group,
    month_key,
    parse_date,
    parse_int,
    ratio,
    revenue_amount,
    strip_text,
    sum_money,
)
from bankmart.operators import lookup, number_rows, share_within, top_k_per_group
from bankmart.plans.reports import facts_per_customer
from bankmart.plans.star import current_customers, fact_count
from bankmart.sources.raw import stored_order


def _month_ordinal(month: str) -> "F.Column":
    return F.substring(month, 1, 4).cast("int") * 12 + F.substring(month, 6, 2).cast("int")


def active_months(fact: DataFrame) -> DataFrame:
    """Distinct (customer_id, month) pairs with at least one fact row; NULL ids excluded."""
    return (fact.filter(F.col("customer_id").isNotNull())
                .select("customer_id", month_key(F.col("date")).alias("month"))
                .distinct())


def customer_retention_monthly(fact: DataFrame) -> DataFrame:
    """Active customers per month and how many were active the calendar month before.

    Each customer's previous active month comes from a window over that
    customer's few active months; the retention base (last month's actives)
    comes from the aggregated monthly counts.
    """
    pairs = active_months(fact).withColumn("_ordinal", _month_ordinal("month"))
    prev = F.lag("_ordinal").over(Window.partitionBy("customer_id").orderBy("_ordinal"))
    flagged = pairs.withColumn("_retained", prev == F.col("_ordinal") - 1)
    monthly = (flagged.groupBy("month", "_ordinal")
                      .agg(F.count(F.lit(1)).alias("active_customers"),
                           F.count_if(F.col("_retained")).alias("retained_customers")))
    base = monthly.select((F.col("_ordinal") + 1).alias("_next"),
                          F.col("active_customers").alias("_base"))
    joined = monthly.join(base, monthly["_ordinal"] == base["_next"], "left")
    return joined.select(
        "month", "active_customers", "retained_customers",
        ratio(F.col("retained_customers"), F.col("_base"), 1, scale=100).alias("retention_pct"))


def _with_first_month(fact: DataFrame) -> DataFrame:
    first = F.min("month").over(Window.partitionBy("customer_id"))
    return active_months(fact).withColumn("first_month", first)


def new_vs_returning_customers_monthly(fact: DataFrame) -> DataFrame:
    """Each month's active customers split into first-time and returning."""
    return (_with_first_month(fact)
            .groupBy("month")
            .agg(F.count_if(F.col("month") == F.col("first_month")).alias("new_customers"),
                 F.count_if(F.col("month") != F.col("first_month"))
                 .alias("returning_customers")))


def monthly_cohort_retention(fact: DataFrame) -> DataFrame:
    """Customers by first active month, and how many are active each later month."""
    pairs = _with_first_month(fact).select(
        F.col("first_month").alias("cohort_month"),
        (_month_ordinal("month") - _month_ordinal("first_month")).cast("int")
        .alias("months_since"))
    grouped = pairs.groupBy("cohort_month", "months_since") \
        .agg(F.count(F.lit(1)).alias("active_customers"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))) \
        .over(Window.partitionBy("cohort_month"))
    return (grouped.withColumn("cohort_size", size)
                   .select("cohort_month", "months_since", "cohort_size", "active_customers",
                           ratio(F.col("active_customers"), F.col("cohort_size"), 1, scale=100)
                           .alias("retention_pct")))


def age_group_revenue(fact: DataFrame, customers: DataFrame,
                      revenue_types=REVENUE_TYPES) -> DataFrame:
    """Revenue, revenue transactions and customers by the current record's age group."""
    per_customer = facts_per_customer(fact, revenue_only=True, revenue_types=revenue_types)
    current = current_customers(customers).select(
        "customer_id", age_group(parse_int(F.col("age"), "customers.age")).alias("age_group"))
    return (per_customer.join(current, "customer_id", "inner")
                        .groupBy("age_group")
                        .agg(F.sum("value").cast("decimal(22,2)").alias("revenue"),
                             F.sum("n").alias("transactions"),
                             F.count(F.lit(1)).alias("customers")))


def channel_by_segment_mix(fact: DataFrame) -> DataFrame:
    """How each trimmed fact segment splits its fact rows across channels."""
    grouped = (fact.groupBy(strip_text(F.col("segment")).alias("segment"), "channel")
                   .agg(fact_count(fact).alias("transactions")))
    return grouped.withColumn("share_pct", share_within(F.col("transactions"), ["segment"]))


def _top_customers_by(fact: DataFrame, customers: DataFrame, attribute: "F.Column",
                      name: str, k: int) -> DataFrame:
    per_customer = facts_per_customer(fact)
    current = current_customers(customers).select("customer_id", attribute.alias(name))
    totals = per_customer.join(current, "customer_id", "inner").select(
        name, "customer_id",
        F.col("value").cast("decimal(22,2)").alias("total_value"),
        F.col("n").alias("transactions"))
    ranked = top_k_per_group(totals, name, [F.desc("total_value"), F.asc("customer_id")], k)
    return ranked.select(name, F.col("rank").cast("int").alias("rank"), "customer_id",
                         "total_value", "transactions")


def top_customers_by_segment(fact: DataFrame, customers: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with the largest value within each current (trimmed) segment."""
    return _top_customers_by(fact, customers, strip_text(F.col("segment")), "segment", k)


def top_customers_by_region(fact: DataFrame, customers: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with the largest value within each current region."""
    return _top_customers_by(fact, customers, F.col("region"), "region", k)


def customer_value_summary(fact: DataFrame, revenue_types=REVENUE_TYPES) -> DataFrame:
    """One activity summary per non-NULL customer id of the fact."""
    return (fact.filter(F.col("customer_id").isNotNull())
                .groupBy("customer_id")
                .agg(F.count(F.lit(1)).alias("transactions"),
                     sum_money(F.col("amount")).alias("total_value"),
                     sum_money(revenue_amount(F.col("type"), F.col("amount"), revenue_types))
                     .alias("revenue"),
                     F.min("date").alias("first_date"),
                     F.max("date").alias("last_date"),
                     F.count_distinct("account_id").alias("accounts_used"),
                     F.count_distinct("channel").alias("channels_used")))


def inactive_customers(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Current customer records with no fact row at all.

    The active ids are made distinct before the anti-join, so a customer with
    a large share of the facts is combined map-side into one row per task
    instead of landing whole on the join's build side.
    """
    active = fact.select("customer_id").filter(F.col("customer_id").isNotNull()).distinct()
    return (current_customers(customers)
            .join(active, "customer_id", "left_anti")
            .select("customer_id",
                    strip_text(F.col("segment")).alias("segment"),
                    "branch",
                    parse_date(F.col("join_date"), "customers.join_date").alias("join_date")))


def segment_revenue(fact: DataFrame, dim_customer: DataFrame,
                    revenue_types=REVENUE_TYPES) -> DataFrame:
    """Revenue-type value by the customer dimension's segment, each dimension row counting."""
    per_customer = facts_per_customer(fact, revenue_only=True, revenue_types=revenue_types)
    return (per_customer.join(dim_customer, "customer_id", "inner")
                        .groupBy("segment")
                        .agg(F.sum("value").cast("decimal(22,2)").alias("total_revenue")))


def branch_new_customers_monthly(customers: DataFrame) -> DataFrame:
    """Customers joining per branch and month, with each branch's running total.

    Each customer counts once, by its newest record: its branch (NULL is a
    group of its own) and the month of its join date. ``cumulative_customers``
    adds up a branch's months in order; the window runs over the aggregated
    branch-months only.
    """
    joined = current_customers(customers).select(
        month_key(parse_date(F.col("join_date"), "customers.join_date")).alias("month"), "branch")
    per_month = joined.groupBy("month", "branch").agg(F.count(F.lit(1)).alias("new_customers"))
    running = (Window.partitionBy("branch").orderBy("month")
                     .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return per_month.withColumn("cumulative_customers", F.sum("new_customers").over(running))


def channel_shift_by_age_group(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Each age group's channel mix, quarter by quarter ('2022-Q1').

    The age group is that of the transaction customer's newest record;
    'Unknown' when the id is NULL or has no record. Facts are counted per
    (customer, quarter, channel) before the lookup, so a customer with a large
    share of the transactions reaches the join as a handful of rows.
    ``share_pct`` is the channel's percentage of the age group's transactions
    in that quarter.
    """
    quarter = F.concat(F.year("date").cast("string"), F.lit("-Q"),
                       F.quarter("date").cast("string"))
    per_customer = (fact.groupBy("customer_id", quarter.alias("quarter"), "channel")
                        .agg(F.count(F.lit(1)).alias("_n")))
    ages = current_customers(customers).select(
        "customer_id", age_group(parse_int(F.col("age"), "customers.age")).alias("age_group"))
    with_age = lookup(per_customer, ages, "customer_id", ["age_group"])
    grouped = (with_age.groupBy("quarter", "age_group", "channel")
                       .agg(F.sum("_n").alias("transactions")))
    return grouped.withColumn("share_pct",
                              share_within(F.col("transactions"), ["quarter", "age_group"]))


def customer_revenue_deciles(fact: DataFrame, groups: int = 10, revenue_types=REVENUE_TYPES) -> DataFrame:
    """Customers in ``groups`` equal groups by revenue, 1 the highest, with each group's share.

    Every customer of the fact takes part, those without revenue included. Equal
    revenue is ordered by id. If the groups cannot be equal, the first ones hold
    one customer more.
    """
    per_customer = (fact.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
                    .agg(sum_money(revenue_amount(F.col("type"), F.col("amount"), revenue_types)).alias("revenue")))
    placed = number_rows(per_customer, F.desc("revenue"), F.asc("customer_id"))
    total = placed.agg(F.count(F.lit(1)).alias("n"))
    size, larger = F.floor(F.col("n") / groups), F.col("n") % groups
    # The first ``larger`` groups hold size + 1 customers each, the rest size.
    edge = larger * (size + 1)
    decile = F.when(F.col("position") <= edge, F.ceil(F.col("position") / (size + 1))).otherwise(
        larger + F.ceil((F.col("position") - edge) / F.greatest(size, F.lit(1))))
    grouped = (placed.join(F.broadcast(total)).groupBy(decile.cast("int").alias("decile"))
               .agg(F.count(F.lit(1)).alias("customers"), F.sum("revenue").cast("decimal(22,2)").alias("revenue"),
                    F.min("revenue").alias("min_revenue"), F.max("revenue").alias("max_revenue")))
    return grouped.withColumn("revenue_share_pct", share_within(F.col("revenue"))).orderBy("decile")


def customer_history(customers: DataFrame) -> DataFrame:
    """Every version of a customer's segment, region and branch, in the order in which they were stored.

    A version is a run of records that agree in all three, so an exact copy adds none and a return to
    earlier values is a new version. ``records`` counts the rows it covers.
    """
    values = ["segment", "region", "branch"]
    rows = customers.select("customer_id", strip_text(F.col("segment")).alias("segment"), "region", "branch",
                            stored_order(customers).alias("at"))
    order = Window.partitionBy("customer_id").orderBy("at")
    now, before = F.struct(*values), F.lag(F.struct(*values)).over(order)
    begins = before.isNull() | ~now.eqNullSafe(before)
    rows = rows.withColumn("begins", begins.cast("int"))
    versions = (rows.withColumn("version", F.sum("begins").over(order.rowsBetween(Window.unboundedPreceding, 0)).cast("int"))
                .groupBy("customer_id", "version", *values).agg(F.count(F.lit(1)).alias("records")))
    latest = F.max("version").over(Window.partitionBy("customer_id"))
    return versions.select("customer_id", "version", *values, "records", (F.col("version") == latest).alias("is_current"))
