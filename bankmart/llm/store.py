"""Intermediate tables on shared storage."""

from pyspark.sql import DataFrame

from bankmart.session import new_work_folder


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the work folder and read again, which ends its plan and survives lost executors."""
    path = new_work_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
