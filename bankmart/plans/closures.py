"""Reports on closed accounts: churn by month and how long accounts had been open."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bankmart.functions import month_key, ratio, tenure_band, try_parse_date
from bankmart.operators import latest_per_key, share_within

CLOSED = "Closed"


def current_closures(closures: DataFrame) -> DataFrame:
    """The newest closure record of each account, with typed dates."""
    return latest_per_key(closures, "account_id").select(
        "account_id", "product", try_parse_date(F.col("open_date")).alias("open_date"),
        try_parse_date(F.col("close_date")).alias("close_date"))


def account_churn_monthly(accounts: DataFrame, closures: DataFrame, closed_status: str = CLOSED) -> DataFrame:
    """Accounts open at the start of each month, opened and closed in it, and the churn rate.

    Runs from the first to the last month with a closure, none left out. An account opens by its
    newest record in ``accounts``, or in ``closures`` if it is no longer there. Accounts without a valid
    opening date, with a closing date before it, or closed at a time nobody recorded are left out.
    """
    current = latest_per_key(accounts, "account_id").select(
        F.col("account_id").alias("id"), try_parse_date(F.col("open_date")).alias("opened"), "status")
    gone = current_closures(closures).select("account_id", "open_date", "close_date")
    both = current.join(gone, F.col("id") == F.col("account_id"), "full")
    opened = F.when(F.col("id").isNotNull(), F.col("opened")).otherwise(F.col("open_date"))
    recorded = F.col("account_id").isNotNull()
    valid = F.when(recorded, F.col("close_date") >= opened).otherwise(~F.col("status").eqNullSafe(closed_status))
    dates = both.where(opened.isNotNull() & valid).select(opened.alias("opened"), F.col("close_date").alias("closed"))

    events = F.array(F.struct(F.col("opened").alias("date"), F.lit(1).alias("opened"), F.lit(0).alias("closed")),
                     F.struct(F.col("closed").alias("date"), F.lit(0).alias("opened"), F.lit(1).alias("closed")))
    months = (dates.select(F.explode(events).alias("event")).select("event.*").where("date IS NOT NULL")
              .groupBy(F.trunc("date", "month").alias("month"))
              .agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed")))
    # From here on there is one row per month.
    span = months.where("closed > 0").agg(F.min("month").alias("first"), F.max("month").alias("last"))
    every = span.select(F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    none = F.lit(0).cast("long")
    filled = (months.union(every.select("month", none, none)).groupBy("month")
              .agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed")))
    before = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    counted = filled.withColumn("open_at_start", F.coalesce(F.sum(F.col("opened") - F.col("closed")).over(before), F.lit(0)))
    return (counted.join(F.broadcast(span), F.col("month").between(F.col("first"), F.col("last")))
            .select(month_key(F.col("month")).alias("month"), "open_at_start", "opened", "closed",
                    ratio(F.col("closed"), F.col("open_at_start"), 2, scale=100, precision=20).alias("churn_pct"))
            .orderBy("month"))


def tenure_at_close(closures: DataFrame) -> DataFrame:
    """Closed accounts per product and tenure band, with the mean days that they had been open."""
    tenure = F.datediff("close_date", "open_date")
    closed = current_closures(closures).select("product", tenure.alias("days")).where("days >= 0")
    grouped = closed.groupBy("product", tenure_band(F.col("days")).alias("tenure_band")).agg(
        F.count(F.lit(1)).alias("closed_accounts"), F.sum("days").alias("days"))
    return grouped.select("product", "tenure_band", "closed_accounts",
                          share_within(F.col("closed_accounts"), ["product"]).alias("share_pct"),
                          ratio(F.col("days"), F.col("closed_accounts"), 1).alias("avg_tenure_days"))
