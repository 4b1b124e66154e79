"""Load by hour of the day, from transactions and the times at which they were served.

Both tables grow with the transactions, so they meet in a shuffled join on the
transaction id. Only id, date and channel travel there.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankmart.constants import FAILED_STATUS
from bankmart.functions import iso_weekday, parse_date, ratio, try_parse_hour
from bankmart.operators import share_within
from bankmart.plans.star import kept_transactions


def _timed(transactions: DataFrame, times: DataFrame, how: str, failed_status: str) -> DataFrame:
    """Kept transactions with the ``hour`` and ``branch`` recorded for their id."""
    kept = kept_transactions(transactions, failed_status).select(
        "transaction_id", parse_date(F.col("date"), "bank_transactions.date").alias("date"), "channel")
    served = times.select("transaction_id", try_parse_hour(F.col("time")).alias("hour"), "branch")
    return kept.join(served, "transaction_id", how)


def hourly_channel_load(transactions: DataFrame, times: DataFrame, failed_status: str = FAILED_STATUS) -> DataFrame:
    """Each channel's transactions by hour of the day, with the busiest single day's count.

    ``hour`` is NULL for transactions without a valid time; they count in the channel's total.
    """
    daily = (_timed(transactions, times, "left", failed_status)
             .groupBy("channel", "hour", "date").agg(F.count(F.lit(1)).alias("n")))
    hourly = daily.groupBy("channel", "hour").agg(F.sum("n").alias("transactions"), F.max("n").alias("peak_transactions"))
    return hourly.select("channel", "hour", "transactions",
                         share_within(F.col("transactions"), ["channel"]).alias("share_pct"), "peak_transactions")


def branch_hourly_load(transactions: DataFrame, times: DataFrame, failed_status: str = FAILED_STATUS) -> DataFrame:
    """Transactions that each branch served by weekday and hour, in total and per day on which it was open.

    The branch is the one that served the transaction. A branch counts as open on dates with a transaction.
    """
    served = times.where(F.col("branch").isNotNull())
    daily = (_timed(transactions, served, "inner", failed_status).where(F.col("hour").isNotNull())
             .groupBy("branch", "date", "hour").agg(F.count(F.lit(1)).alias("n"))
             .withColumn("day_of_week", iso_weekday(F.col("date"))))
    hourly = daily.groupBy("branch", "day_of_week", "hour").agg(F.sum("n").alias("transactions"))
    open_dates = (daily.groupBy(F.col("branch").alias("open_branch"), F.col("day_of_week").alias("open_day"))
                  .agg(F.count_distinct("date").alias("open_dates")))
    return (hourly.join(open_dates, (F.col("branch") == F.col("open_branch")) & (F.col("day_of_week") == F.col("open_day")))
            .select("branch", "day_of_week", "hour", "transactions", "open_dates",
                    ratio(F.col("transactions"), F.col("open_dates"), 2, precision=20).alias("avg_per_day")))
