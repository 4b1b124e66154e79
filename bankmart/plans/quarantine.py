"""Refresh the star schema from a delivery that holds unreadable values.

Rows that would stop the refresh are written to quarantine tables, with the names
of their bad columns, and the star tables are built from the others.
"""

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankmart.constants import FAILED_STATUS
from bankmart.functions import fits_integer, fits_money, fits_number, is_date_text
from bankmart.plans.pipeline import star_schema_full_refresh
from bankmart.schemas import RAW_COLUMNS
from bankmart.sources.raw import RawTables

BAD_COLUMNS = "bad_columns"

# The values that the refresh must read, with the test that each has to pass.
REQUIRED = {
    "customers": {"age": fits_integer, "join_date": is_date_text},
    "accounts": {"balance": fits_money, "interest_rate": fits_number},
    "bank_transactions": {"date": is_date_text, "amount": fits_money},
}

# The star table that holds the rows of each raw table.
LOADED_AS = {"customers": "dim_customer", "accounts": "dim_account", "bank_transactions": "fact_transactions"}


def bad_columns(table: str, failed_status: str = FAILED_STATUS) -> "F.Column":
    """Names of the columns whose values the refresh cannot read, in one array per row.

    The amount of a failed transaction is never read, so it may hold anything.
    """
    names = []
    for column, fits in REQUIRED[table].items():
        bad = ~fits(F.col(column))
        if column == "amount":
            bad = bad & ~F.col("status").eqNullSafe(failed_status)
        names.append(F.when(bad, column))
    return F.array_compact(F.array(*names))


def star_refresh_with_quarantine(spark: SparkSession, raw: RawTables, out_folder: str,
                                 failed_status: str = FAILED_STATUS) -> DataFrame:
    """Write the star tables to ``out_folder`` and rows with bad values to ``out_folder/quarantine``.

    Quarantined rows keep their raw columns unchanged and get the array ``bad_columns``. Lookups ignore
    them, so an older readable record of the same account or customer counts. Earlier output is replaced.
    Returns, per raw table, the rows read, quarantined, skipped as failed and loaded.
    """
    checked = {name: raw.table(name).withColumn(BAD_COLUMNS, bad_columns(name, failed_status)) for name in REQUIRED}
    for name, rows in checked.items():
        (rows.where(F.size(BAD_COLUMNS) > 0).select(*RAW_COLUMNS[name], BAD_COLUMNS)
         .write.mode("overwrite").parquet(os.path.join(out_folder, "quarantine", name)))

    def readable(name: str) -> DataFrame:
        return checked[name].where(F.size(BAD_COLUMNS) == 0).drop(BAD_COLUMNS) if name in checked else raw.table(name)

    audit = star_schema_full_refresh(spark, RawTables(readable), out_folder, failed_status)
    parts = []
    for name, loaded in LOADED_AS.items():
        aside = quarantined(spark, out_folder, name).agg(F.count(F.lit(1)).alias("rows_quarantined"))
        counts = audit.agg(*[
            F.coalesce(F.sum(F.when((F.col("stage") == stage) & (F.col("table_name") == table), F.col("row_count"))), F.lit(0)).alias(alias)
            for stage, table, alias in (("extract", name, "good"), ("skipped", name, "rows_skipped"), ("load", loaded, "rows_loaded"))])
        parts.append(counts.join(F.broadcast(aside)).select(
            F.lit(name).alias("table_name"), (F.col("good") + F.col("rows_quarantined")).alias("rows_read"),
            "rows_quarantined", "rows_skipped", "rows_loaded"))
    return reduce(DataFrame.unionAll, parts)


def quarantined(spark: SparkSession, out_folder: str, table: str) -> DataFrame:
    """The rows of a raw table that the last refresh of ``out_folder`` set aside."""
    schema = ", ".join(f"{column} string" for column in RAW_COLUMNS[table]) + f", {BAD_COLUMNS} array<string>"
    return spark.read.schema(schema).parquet(os.path.join(out_folder, "quarantine", table))
