"""Data-quality reports over the raw delivery and the fact.

They report, never reject: every check returns counts or the offending rows.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankmart.constants import FAILED_STATUS
from bankmart.functions import (
    is_blank,
    is_date_text,
    is_integer_text,
    is_number_text,
    month_key,
    parse_date,
    strip_text,
)
from bankmart.operators import spread_join
from bankmart.schemas import RAW_COLUMNS


def orphan_transactions(fact: DataFrame, accounts: DataFrame) -> DataFrame:
    """Fact rows whose account id matches no account row (NULL ids included)."""
    known = accounts.select(F.col("account_id").alias("_known_account"))
    return spread_join(fact, known, "account_id", "_known_account", "left_anti")


def duplicate_transaction_ids(transactions: DataFrame) -> DataFrame:
    """Ids on more than one raw row: copies, distinct versions and date span.

    ``versions`` counts distinct rows over all eight columns (NULL equal to
    NULL): 1 means pure re-delivery, more means the id was reused. Equal rows are
    counted first, so an id on very many rows is split. Only the id, the date and 128 bits
    of a SHA-256 digest of the other columns are shuffled.
    """
    others = [F.coalesce(F.concat(F.length(c), F.lit(":"), F.col(c)), F.lit("-"))
              for c in RAW_COLUMNS["bank_transactions"] if c not in ("transaction_id", "date")]
    digest = F.substring(F.unhex(F.sha2(F.concat(*others), 256)), 1, 16)
    date = parse_date(F.col("date"), "bank_transactions.date")
    rows = (transactions.select("transaction_id", "date", digest.alias("others"))
            .groupBy("transaction_id", "date", "others").agg(F.count(F.lit(1)).alias("rows")))
    return (rows.groupBy("transaction_id")
            .agg(F.sum("rows").alias("copies"),
                 F.count(F.lit(1)).alias("versions"),
                 F.min(date).alias("first_date"),
                 F.max(date).alias("last_date"))
            .filter(F.col("copies") > 1))


def load_audit_by_month(transactions: DataFrame, failed_status: str = FAILED_STATUS) -> DataFrame:
    """Rows read, dropped as failed, kept, and kept-but-failed-looking per booking month."""
    failed = F.col("status").eqNullSafe(failed_status)
    lookalike = ~failed & (F.lower(strip_text(F.col("status"))) == failed_status.lower())
    grouped = (transactions
               .groupBy(month_key(parse_date(F.col("date"), "bank_transactions.date"))
                        .alias("month"))
               .agg(F.count(F.lit(1)).alias("raw_rows"),
                    F.count_if(failed).alias("failed_rows"),
                    F.count_if(lookalike).alias("failed_lookalike_rows")))
    return grouped.select("month", "raw_rows", "failed_rows",
                          (F.col("raw_rows") - F.col("failed_rows")).alias("kept_rows"),
                          "failed_lookalike_rows")


# (table, column, validity test, fatal): the values the star refresh parses.
RAW_VALUE_CHECKS = (
    ("customers", "age", is_integer_text, True),
    ("customers", "join_date", is_date_text, True),
    ("accounts", "balance", is_number_text, True),
    ("accounts", "interest_rate", is_number_text, True),
    ("accounts", "open_date", is_date_text, False),
    ("bank_transactions", "date", is_date_text, True),
    ("bank_transactions", "amount", is_number_text, True),
)


def raw_value_check(customers: DataFrame, accounts: DataFrame, transactions: DataFrame,
                    failed_status: str = FAILED_STATUS) -> DataFrame:
    """Bad-value counts for every raw value the refresh parses, seven rows.

    One aggregation per table; ``amount`` is checked only on rows the fact
    keeps. ``fatal`` says whether a bad value stops the refresh.
    """
    tables = {"customers": customers, "accounts": accounts, "bank_transactions": transactions}
    kept = ~F.col("status").eqNullSafe(failed_status)
    parts = []
    for table, df in tables.items():
        checks = [c for c in RAW_VALUE_CHECKS if c[0] == table]
        aggs = []
        for i, (_, column, valid, _) in enumerate(checks):
            scope = kept if column == "amount" else F.lit(True)
            aggs.append(F.count_if(scope).alias(f"checked_{i}"))
            aggs.append(F.count_if(scope & ~valid(F.col(column))).alias(f"bad_{i}"))
        counts = df.agg(*aggs)
        rows = ", ".join(
            f"'{table}', '{column}', checked_{i}, bad_{i}, {str(fatal).lower()}"
            for i, (_, column, _, fatal) in enumerate(checks))
        parts.append(counts.selectExpr(
            f"stack({len(checks)}, {rows}) as "
            "(table_name, column_name, rows_checked, bad_values, fatal)"))
    return reduce(DataFrame.unionAll, parts).select(
        "table_name", "column_name",
        F.col("rows_checked").cast("bigint").alias("rows_checked"),
        F.col("bad_values").cast("bigint").alias("bad_values"),
        "fatal")


def column_null_profile(tables: dict) -> DataFrame:
    """Rows, NULLs, blanks and exact distinct values of every raw column.

    Each table is unpivoted to (column, value) and aggregated twice: first per
    distinct value (combined map-side, so a frequent value costs one row per
    task), then per column. One scan and two small shuffles per table instead
    of one distinct aggregate per column.
    """
    parts = []
    for table, df in tables.items():
        columns = list(RAW_COLUMNS[table])
        long = df.select(*columns).unpivot([], columns, "column_name", "value")
        per_value = (long.groupBy("column_name", "value")
                         .agg(F.count(F.lit(1)).alias("n")))
        per_column = (per_value.groupBy("column_name")
                      .agg(F.sum("n").alias("row_count"),
                           F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0))
                           .alias("nulls"),
                           F.sum(F.when(is_blank(F.col("value")), F.col("n")).otherwise(0))
                           .alias("blanks"),
                           F.count("value").alias("distinct_values")))
        parts.append(per_column.select(F.lit(table).alias("table_name"), "*"))
    profile = reduce(DataFrame.unionAll, parts)
    # Every column gets a row, zeros included, even when its table is empty.
    spark = next(iter(tables.values())).sparkSession
    expected = spark.createDataFrame(
        [(t, c) for t in tables for c in RAW_COLUMNS[t]], "table_name string, column_name string")
    return expected.join(profile, ["table_name", "column_name"], "left").select(
        "table_name", "column_name",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("row_count", "nulls", "blanks", "distinct_values")])
