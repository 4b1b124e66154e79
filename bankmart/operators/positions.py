"""Positions and running values over a whole table, without one task that holds it all."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bankmart.session import checkpoint_root


def number_rows(df: DataFrame, *order: Column, name: str = "position") -> DataFrame:
    """Number all rows from 1 in ``order``, which must be unique per row.

    Rows are dealt to tasks by ranges of the order. Each task numbers its own, and adds the rows of
    the ranges before it. The ranges are checkpointed, as drawing them anew could move a row.
    """
    checkpoint_root(df.sparkSession)
    dealt = df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()).checkpoint()
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # One row per range, so this window stays small.
    ranges = (dealt.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows"))
              .select("_range", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before")))
    within = Window.partitionBy("_range").orderBy(*order)
    return (dealt.join(ranges, "_range")
            .withColumn(name, F.row_number().over(within) + F.col("_before")).drop("_range", "_before"))


def highest_before(df: DataFrame, value: str, file: str, row: str, name: str, block_rows: int = 1_000_000) -> DataFrame:
    """Add the highest ``value`` among all rows stored before each row, however far back; NULL for the first.

    ``file`` and ``row`` give the stored order. The table is cut into blocks of rows. The highest value of
    each block is carried forward over the blocks, one row each, and the rest is found inside the block. Rows
    are sorted under their block's number, so the sort need not hold the long name of a file in every row.
    """
    df = df.withColumn("_block", F.floor(F.col(row) / block_rows))
    blocks = Window.orderBy(file, "_block")
    earlier = blocks.rowsBetween(Window.unboundedPreceding, -1)
    carried = (df.groupBy(file, "_block").agg(F.max(value).alias("_top"))
               .select(file, "_block", F.row_number().over(blocks).alias("_number"), F.max("_top").over(earlier).alias("_carried")))
    inside = Window.partitionBy("_number").orderBy(row).rowsBetween(Window.unboundedPreceding, -1)
    return (df.join(F.broadcast(carried), [file, "_block"])
            .withColumn(name, F.greatest("_carried", F.max(value).over(inside))).drop("_block", "_number", "_carried"))
