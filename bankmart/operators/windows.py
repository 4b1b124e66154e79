"""Window steps: shares, previous periods and per-group top-k.

Unpartitioned windows are only applied to already aggregated rows (months,
channels), whose count does not grow with the data.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bankmart.functions.arithmetic import ratio


def share_within(count: Column, partition=(), places: int = 1) -> Column:
    """``count`` as a percentage of its total over ``partition`` (all rows if empty)."""
    window = Window.partitionBy(*partition)
    return ratio(count, F.sum(count).over(window), places, scale=100)


def previous_value(value: str, order: str, partition=()) -> Column:
    """The value on the previous row by ``order`` within ``partition``; NULL on the first."""
    return F.lag(value).over(Window.partitionBy(*partition).orderBy(order))


def calendar_lag(df: DataFrame, month_col: str, value_cols, months: int, suffix: str,
                 keys=()) -> DataFrame:
    """Add each of ``value_cols`` from the row exactly ``months`` calendar months earlier.

    ``month_col`` is a 'yyyy-MM' key. A missing earlier month gives NULL. An
    equi-join on (keys, shifted month), so it does not depend on rows being
    consecutive.
    """
    keys = list(keys)
    current = df.alias("_current")
    earlier = df.select(
        *[F.col(k).alias(f"_earlier_{k}") for k in keys],
        F.date_format(F.add_months(F.to_date(F.col(month_col), "yyyy-MM"), months), "yyyy-MM")
        .alias("_shifted_month"),
        *[F.col(c).alias(c + suffix) for c in value_cols],
    )
    cond = [F.col(f"_current.{month_col}") == F.col("_shifted_month")] + [
        F.col(f"_current.{k}").eqNullSafe(F.col(f"_earlier_{k}")) for k in keys
    ]
    joined = current.join(earlier, cond, "left")
    return joined.select(*[F.col(f"_current.{c}") for c in df.columns],
                         *[F.col(c + suffix) for c in value_cols])


def top_k_per_group(df: DataFrame, group, order, k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group by ``order``, numbered 1..k in ``rank_col``.

    ``row_number() <= k`` is planned with a partial group limit before the
    shuffle, so each map task sends at most ``k`` rows per group even when a
    group holds most of the data.
    """
    group = [group] if isinstance(group, str) else list(group)
    window = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(window)).filter(F.col(rank_col) <= k)
