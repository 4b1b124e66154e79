"""Read the raw tables, binding columns by name.

A table's stored row order decides the newest record of a repeated id. For
Parquet it is (file path, row index in the file), read from the scan's hidden
``_metadata`` column only by the queries that need it; CSV readers and staged
copies carry it as an explicit ``_row_order`` column.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankmart.schemas import RAW_COLUMNS

ROW_ORDER = "_row_order"



def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` in ``folder``: ``name.parquet`` if present, else ``name``."""
    candidate = os.path.join(folder, f"{name}.parquet")
    if "://" in folder or os.path.exists(candidate):
        return candidate
    return os.path.join(folder, name)


def parquet_row_order() -> "F.Column":
    """Stored order of a Parquet row: (file path, row index within the file)."""
    return F.struct(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.row_index").alias("row"),
    )


def read_raw_table(spark: SparkSession, path: str, name: str, row_order: bool = False) -> DataFrame:
    """Read raw table ``name`` from Parquet at ``path`` as text columns.

    Columns are selected by name, so a file whose columns come in another
    order still binds correctly; a missing column is an error. With
    ``row_order`` the stored order is materialised as a ``_row_order`` column
    (needed once rows leave the scan, e.g. when cut into deliveries);
    otherwise ``stored_order`` resolves it from the scan's metadata on demand.
    """
    df = spark.read.parquet(path)
    columns = [F.col(c).cast("string").alias(c) for c in RAW_COLUMNS[name]]
    if row_order:
        columns.append(parquet_row_order().alias(ROW_ORDER))
    return df.select(*columns)


def stored_order(df: DataFrame) -> "F.Column":
    """Sort key of ``df``'s stored row order: its ``_row_order`` column, else Parquet metadata."""
    if ROW_ORDER in df.columns:
        return F.col(ROW_ORDER)
    return parquet_row_order()


def raw_columns(df: DataFrame, name: str) -> DataFrame:
    """Only the delivered columns of raw table ``name``, without ``_row_order``."""
    return df.select(*RAW_COLUMNS[name])


class RawTables:
    """The raw tables of one delivery, each opened on first use.

    Opening a Parquet table reads its footer in a small Spark job, so a query
    that needs only the transactions does not pay for the others.
    """

    def __init__(self, opener):
        self._opener = opener
        self._opened = {}

    def table(self, name: str) -> DataFrame:
        if name not in RAW_COLUMNS:
            raise KeyError(f"unknown raw table: {name}")
        if name not in self._opened:
            self._opened[name] = self._opener(name)
        return self._opened[name]

    @property
    def customers(self) -> DataFrame:
        return self.table("customers")

    @property
    def accounts(self) -> DataFrame:
        return self.table("accounts")

    @property
    def bank_transactions(self) -> DataFrame:
        return self.table("bank_transactions")

    @property
    def branch_targets(self) -> DataFrame:
        return self.table("branch_targets")

    @property
    def transaction_times(self) -> DataFrame:
        return self.table("transaction_times")

    @property
    def account_closures(self) -> DataFrame:
        return self.table("account_closures")


def load_raw(spark: SparkSession, folder: str) -> RawTables:
    """Lazily open the raw Parquet tables in ``folder``."""
    return RawTables(lambda name: read_raw_table(spark, table_path(folder, name), name))


def load_raw_csv(spark: SparkSession, folder: str, multi_line: bool = True) -> RawTables:
    """Lazily open a raw delivery of CSV folders ``folder/<table>``, binding by header name."""
    from bankmart.sources.csv import read_csv_table

    return RawTables(lambda name: read_csv_table(
        spark, os.path.join(folder, name), RAW_COLUMNS[name], multi_line))
