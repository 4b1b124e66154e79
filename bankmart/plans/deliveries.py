"""Reports on how transactions were delivered: late, or more than once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankmart.constants import FAILED_STATUS, REVENUE_TYPES
from bankmart.functions import month_key, parse_date, parse_money, ratio, revenue_amount, sum_money
from bankmart.operators import highest_before
from bankmart.plans.star import kept_transactions
from bankmart.schemas import RAW_COLUMNS
from bankmart.sources.raw import stored_order


def late_delivery_report(transactions: DataFrame, block_rows: int = 1_000_000) -> DataFrame:
    """Per booking month, rows delivered after rows with a later date, and how many days late they were.

    A row is late by the days from its date to the latest date delivered before it. Failed rows and
    repeats count. ``late_after_month_end`` counts late rows whose month was already over by then.
    """
    at = stored_order(transactions)
    rows = transactions.select(parse_date(F.col("date"), "bank_transactions.date").alias("date"),
                               at["file"].alias("file"), at["row"].alias("row"))
    rows = highest_before(rows, "date", "file", "row", "reached", block_rows)
    days = F.when(F.col("reached") > F.col("date"), F.datediff("reached", "date"))
    rows = rows.select(month_key(F.col("date")).alias("month"), month_key(F.col("reached")).alias("reached"), days.alias("days"))
    grouped = rows.groupBy("month").agg(
        F.count(F.lit(1)).alias("delivered_rows"), F.count("days").alias("late_rows"),
        F.count_if(F.col("days").isNotNull() & (F.col("reached") > F.col("month"))).alias("late_after_month_end"),
        F.sum("days").alias("total_days"), F.max("days").alias("max_days_late"))
    return grouped.select("month", "delivered_rows", "late_rows", "late_after_month_end",
                          ratio(F.col("total_days"), F.col("late_rows"), 2, precision=20).alias("avg_days_late"),
                          "max_days_late").orderBy("month")


def redelivered_revenue_monthly(transactions: DataFrame, failed_status: str = FAILED_STATUS,
                                revenue_types=REVENUE_TYPES) -> DataFrame:
    """How much of each month's revenue is counted more than once because rows were delivered again.

    Rows equal in every column are deliveries of one transaction: one counts, the others are surplus.
    """
    copies = kept_transactions(transactions, failed_status).groupBy(*RAW_COLUMNS["bank_transactions"]).agg(
        F.count(F.lit(1)).alias("copies"))
    amount = revenue_amount(F.col("type"), parse_money(F.col("amount"), "bank_transactions.amount"), revenue_types)
    rows = copies.select(month_key(parse_date(F.col("date"), "bank_transactions.date")).alias("month"),
                         amount.alias("amount"), "copies", (F.col("copies") - 1).alias("surplus"))
    grouped = rows.groupBy("month").agg(
        F.sum("surplus").alias("surplus_rows"), sum_money(F.col("amount") * F.col("copies")).alias("reported_revenue"),
        sum_money(F.col("amount") * F.col("surplus")).alias("surplus_revenue"))
    net = (F.col("reported_revenue") - F.col("surplus_revenue")).cast("decimal(22,2)")
    return grouped.select("*", net.alias("net_revenue")).withColumn(
        "overstated_pct", ratio(F.col("surplus_revenue"), F.col("net_revenue"), 2, scale=100, precision=20)).orderBy("month")
