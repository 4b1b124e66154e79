"""The table behind the KPI dashboard: every slice of the fact, with all subtotals."""

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankmart.constants import REVENUE_TYPES
from bankmart.functions import month_key, revenue_amount, strip_text, sum_money
from bankmart.operators import lookup
from bankmart.plans.star import current_customers

DIMENSIONS = ("month", "region", "segment", "channel")


def _for_each_subset(df: DataFrame, dimensions) -> DataFrame:
    """Each row once per subset of ``dimensions``: those outside it are NULL and ``by_<dimension>`` is false."""
    subsets = [F.struct(*[(F.col(d) if chosen else F.lit(None).cast("string")).alias(d) for d, chosen in zip(dimensions, choice)],
                        *[F.lit(chosen).alias(f"by_{d}") for d, chosen in zip(dimensions, choice)])
               for choice in product((True, False), repeat=len(dimensions))]
    others = [column for column in df.columns if column not in dimensions]
    return df.select(*others, F.explode(F.array(*subsets)).alias("slice")).select(*others, "slice.*")


def dashboard_kpi_cube(fact: DataFrame, customers: DataFrame, revenue_types=REVENUE_TYPES) -> DataFrame:
    """Revenue, transactions and active customers for all 16 groupings by month, region, segment and channel.

    ``grouped_by`` names the dimensions of a row; the others are NULL. ``fact`` needs no looked-up columns.

    Facts are first summed per customer, month and channel, and only those sums are looked up. A customer has
    one region and one segment. So distinct customers are counted for the four groupings by month and
    channel only, and these counts add up over regions and segments.
    """
    per_customer = fact.groupBy("customer_id", month_key(F.col("date")).alias("month"), "channel").agg(
        sum_money(revenue_amount(F.col("type"), F.col("amount"), revenue_types)).alias("revenue"),
        F.count(F.lit(1)).alias("transactions"))
    current = current_customers(customers).select("customer_id", "region", strip_text(F.col("segment")).alias("segment"))
    placed = lookup(per_customer, current, "customer_id", ["region", "segment"])
    sums = [F.sum("revenue").alias("revenue"), F.sum("transactions").alias("transactions")]
    times = _for_each_subset(placed, ("month", "channel"))
    times = times.groupBy("by_month", "by_channel", "month", "channel", "region", "segment", "customer_id").agg(*sums)
    times = times.groupBy("by_month", "by_channel", "month", "channel", "region", "segment").agg(
        *sums, F.count("customer_id").alias("active_customers"))
    flags = [f"by_{d}" for d in DIMENSIONS]
    cube = (_for_each_subset(times, ("region", "segment")).groupBy(*flags, *DIMENSIONS)
            .agg(*sums, F.sum("active_customers").alias("active_customers")))
    label = F.concat_ws(",", *[F.when(F.col(f"by_{d}"), d) for d in DIMENSIONS])
    return cube.select(label.alias("grouped_by"), *DIMENSIONS, F.col("revenue").cast("decimal(22,2)").alias("revenue"),
                       "transactions", "active_customers")
