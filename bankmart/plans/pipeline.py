"""End-to-end jobs: full star refresh, SQL views, CSV export and the report suite.

These are the only builders that run actions. Written tables replace earlier
output in full (Spark's overwrite mode). Row counts in the audits are read
back from what was written, so a retried task or a lost executor cannot
inflate them.
"""

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankmart.constants import FAILED_STATUS
from bankmart.plans import reports, star
from bankmart.schemas import RAW_TABLES, STAR_SCHEMAS, STAR_TABLES
from bankmart.session import settings
from bankmart.sources.csv import read_csv_table, write_csv_table
from bankmart.sources.raw import RawTables, raw_columns

AUDIT_TABLE = "_refresh_audit"
AUDIT_SCHEMA = "stage string, table_name string, row_count bigint"

# Facts of one busy account are split over tasks beyond this size; Spark's own limit is four times as high.
SPLIT_CONF = {"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m"}

REPORTS = (
    "revenue_vs_target", "revenue_by_product_channel", "segment_analysis",
    "regional_performance", "channel_mix", "top_customers", "mom_growth",
    "account_status_summary", "data_quality_report",
)


def build_star(raw: RawTables) -> dict:
    """The five star tables of a raw delivery, as lazy DataFrames."""
    fact = star.fact_transactions(raw.bank_transactions, raw.accounts, raw.customers)
    return {
        "dim_customer": star.dim_customer(raw.customers),
        "dim_account": star.dim_account(raw.accounts),
        "dim_date": star.dim_date(raw.bank_transactions),
        "fact_transactions": fact,
        # The rollup uses no looked-up column, so it is spared the lookups.
        "fact_monthly_kpis": star.fact_monthly_kpis(star.fact_core(raw.bank_transactions, check_failed=True)),
    }


def read_star(spark: SparkSession, folder: str) -> dict:
    """Star tables written by ``star_schema_full_refresh``, in their declared column order."""
    return {name: spark.read.schema(STAR_SCHEMAS[name]).parquet(os.path.join(folder, name))
            for name in STAR_TABLES}


def _count_rows(spark: SparkSession, stage: str, counts) -> DataFrame:
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
               .select(F.lit(stage).alias("stage"), F.lit(name).alias("table_name"), "row_count")
             for name, df in counts]
    return reduce(DataFrame.unionAll, parts)


def _count_by_date(transactions: DataFrame, failed_status: str) -> DataFrame:
    """Transactions and failed ones among them per booking date as delivered: a few rows for each day."""
    return transactions.groupBy("date").agg(
        F.count(F.lit(1)).alias("extracted"),
        F.count_if(F.col("status").eqNullSafe(failed_status)).alias("skipped"))


def star_schema_full_refresh(spark: SparkSession, raw: RawTables, out_folder: str,
                             failed_status: str = FAILED_STATUS) -> DataFrame:
    """Rebuild and write the five star tables in ``out_folder``; return the row-count audit.

    The audit table in the folder is emptied first and written last, so a run
    that fails part-way (on a value that does not parse, for instance) is
    never reported as done. The fact is written once and the monthly rollup
    is computed from the written fact, not from a second pass over the raw
    tables. Returns (stage, table_name, row_count): 'extract' per raw table,
    'skipped' for failed transactions, 'load' per star table.
    """
    audit_path = os.path.join(out_folder, AUDIT_TABLE)
    spark.createDataFrame([], AUDIT_SCHEMA).write.mode("overwrite").parquet(audit_path)

    # One pass over the transactions gives the date dimension and their extract and skipped counts.
    by_date = _count_by_date(raw.bank_transactions, failed_status).persist()
    try:
        tables = build_star(raw)
        tables["dim_date"] = star.dim_date(by_date)
        # A limit that the session sets itself stays.
        with settings(spark, {key: value for key, value in SPLIT_CONF.items() if spark.conf.get(key, None) is None}):
            for name in ("dim_customer", "dim_account", "dim_date", "fact_transactions"):
                tables[name].write.mode("overwrite").parquet(os.path.join(out_folder, name))
        written_fact = spark.read.schema(STAR_SCHEMAS["fact_transactions"]) \
            .parquet(os.path.join(out_folder, "fact_transactions"))
        star.fact_monthly_kpis(written_fact).write.mode("overwrite") \
            .parquet(os.path.join(out_folder, "fact_monthly_kpis"))

        written = read_star(spark, out_folder)
        transactions = by_date.agg(
            *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in ("extracted", "skipped")]
        ).selectExpr("stack(2, 'extract', 'bank_transactions', extracted, "
                     "'skipped', 'bank_transactions', skipped) as (stage, table_name, row_count)")
        others = [name for name in RAW_TABLES if name != "bank_transactions"]
        extract = _count_rows(spark, "extract",
                              [(name, raw_columns(raw.table(name), name)) for name in others])
        load = _count_rows(spark, "load", [(name, written[name]) for name in STAR_TABLES])
        audit = extract.unionAll(transactions).unionAll(load)
        audit.write.mode("overwrite").parquet(audit_path)
    finally:
        by_date.unpersist()
    return spark.read.schema(AUDIT_SCHEMA).parquet(audit_path)


def register_star_views(spark: SparkSession, raw: RawTables) -> DataFrame:
    """Register the five star tables and the raw branch targets as session SQL views.

    Returns (view_name, row_count) per view; counting scans each view.
    """
    views = dict(build_star(raw))
    views["branch_targets"] = raw_columns(raw.branch_targets, "branch_targets")
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    parts = [spark.sql(f"SELECT '{name}' AS view_name, count(*) AS row_count FROM {name}")
             for name in views]
    return reduce(DataFrame.unionAll, parts)


def star_csv_export(spark: SparkSession, raw: RawTables, out_folder: str) -> DataFrame:
    """Write each star table as a folder of headered CSV files; report what was written.

    Returns (table_name, header, row_count), the count read back from the
    written files.
    """
    tables = build_star(raw)
    rows = []
    for name in STAR_TABLES:
        columns = list(STAR_SCHEMAS[name].fieldNames())
        path = os.path.join(out_folder, name)
        write_csv_table(tables[name], path, columns)
        back = read_csv_table(spark, path, columns)
        rows.append(back.agg(F.count(F.lit(1)).alias("row_count"))
                        .select(F.lit(name).alias("table_name"),
                                F.lit(",".join(columns)).alias("header"), "row_count"))
    return reduce(DataFrame.unionAll, rows)


def run_reports(star_tables: dict, branch_targets: DataFrame) -> dict:
    """The nine KPI reports over (written) star tables, as lazy DataFrames."""
    fact = star_tables["fact_transactions"]
    monthly = star_tables["fact_monthly_kpis"]
    dim_customer = star_tables["dim_customer"]
    dim_account = star_tables["dim_account"]
    return {
        "revenue_vs_target": reports.revenue_vs_target(monthly, branch_targets),
        "revenue_by_product_channel": reports.revenue_by_product_channel(fact),
        "segment_analysis": reports.segment_analysis(fact, dim_customer),
        "regional_performance": reports.regional_performance(fact),
        "channel_mix": reports.channel_mix(fact),
        "top_customers": reports.top_customers(fact, dim_customer),
        "mom_growth": reports.mom_growth(monthly),
        "account_status_summary": reports.account_status_summary(dim_account),
        "data_quality_report": reports.data_quality_report(fact, dim_account),
    }


def kpi_report_suite(spark: SparkSession, raw: RawTables, out_folder: str) -> DataFrame:
    """Refresh the star schema, then write the nine reports as tables from the written star.

    Star tables go to ``out_folder/star``, reports to ``out_folder/reports/<name>``.
    Returns (report_name, row_count), counted from the written reports.
    """
    star_folder = os.path.join(out_folder, "star")
    star_schema_full_refresh(spark, raw, star_folder).collect()
    written = read_star(spark, star_folder)
    outputs = run_reports(written, raw_columns(raw.branch_targets, "branch_targets"))
    counts = []
    for name in REPORTS:
        path = os.path.join(out_folder, "reports", name)
        outputs[name].write.mode("overwrite").parquet(path)
        counts.append((name, spark.read.schema(outputs[name].schema).parquet(path)))
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
               .select(F.lit(name).alias("report_name"), "row_count") for name, df in counts]
    return reduce(DataFrame.unionAll, parts)
