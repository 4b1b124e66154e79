"""Newest record per key."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bankmart.sources.raw import stored_order


def latest_per_key(df: DataFrame, keys, order=None) -> DataFrame:
    """Keep, for each value of ``keys``, the row that sorts last by ``order``.

    ``order`` (a column name or Column) defaults to the stored row order of a
    raw table, so later records win and exact copies collapse. Written as ``row_number() = 1``,
    which Spark plans as a partial group limit before the shuffle and a final
    one after it: each map task sends at most one row per key, so a key
    repeated millions of times does not land whole on one task.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    if order is None:
        order = stored_order(df)
    elif isinstance(order, str):
        order = F.col(order)
    window = Window.partitionBy(*keys).orderBy(order.desc())
    return (df.withColumn("_latest_rank", F.row_number().over(window))
              .filter(F.col("_latest_rank") == 1)
              .drop("_latest_rank"))
