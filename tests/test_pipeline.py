"""Full refresh, SQL views, CSV exchange and the report suite on the hand-made delivery."""

import glob
import os

import pytest

from bankmart import jobs
from bankmart.plans.pipeline import star_schema_full_refresh
from bankmart.sources import load_raw
from bankmart.sources.raw import RawTables
from tests.fixtures import TABLES, schema, write_delivery


@pytest.fixture(scope="module")
def edge(spark, tmp_path_factory):
    return write_delivery(spark, str(tmp_path_factory.mktemp("edge")))


def test_full_refresh_audit_and_rerun(spark, edge, tmp_path):
    out = str(tmp_path / "star")
    audit = {(r.stage, r.table_name): r.row_count
             for r in jobs.star_schema_full_refresh(spark, edge, out).collect()}
    assert audit == {
        ("extract", "customers"): 7, ("extract", "accounts"): 5,
        ("extract", "bank_transactions"): 8, ("extract", "branch_targets"): 5,
        ("skipped", "bank_transactions"): 1,
        ("load", "dim_customer"): 7, ("load", "dim_account"): 5, ("load", "dim_date"): 6,
        ("load", "fact_transactions"): 7, ("load", "fact_monthly_kpis"): 4,
    }
    fact = sorted(tuple(r) for r in spark.read.parquet(os.path.join(out, "fact_transactions")).collect())
    again = {(r.stage, r.table_name): r.row_count
             for r in jobs.star_schema_full_refresh(spark, edge, out).collect()}
    assert again == audit
    assert sorted(tuple(r) for r in
                  spark.read.parquet(os.path.join(out, "fact_transactions")).collect()) == fact


def test_full_refresh_reads_the_transactions_twice(spark, edge, tmp_path):
    """Once for the dates and counts, once for the fact."""
    raw, read = load_raw(spark, edge), spark.sparkContext.accumulator(0)

    def counted(row):
        read.add(1)
        return row

    transactions = spark.createDataFrame(raw.bank_transactions.rdd.map(counted), schema("bank_transactions"))
    tables = RawTables(lambda name: transactions if name == "bank_transactions" else raw.table(name))
    audit = {tuple(r) for r in star_schema_full_refresh(spark, tables, str(tmp_path / "star")).collect()}
    assert {("extract", "bank_transactions", 8), ("skipped", "bank_transactions", 1), ("load", "dim_date", 6)} <= audit
    assert read.value == 2 * len(TABLES["bank_transactions"])


def test_full_refresh_without_transactions(spark, tmp_path):
    folder = write_delivery(spark, str(tmp_path / "raw"), {"bank_transactions": []})
    audit = {tuple(r)[:2]: r.row_count for r in jobs.star_schema_full_refresh(spark, folder, str(tmp_path / "star")).collect()}
    assert audit["extract", "bank_transactions"] == audit["skipped", "bank_transactions"] == audit["load", "dim_date"] == 0


def test_failed_refresh_is_not_reported_done(spark, tmp_path):
    bad = TABLES["bank_transactions"] + [
        ("t9", "2022-02-03", "a1", "c1", "Fee", "N/A", "ATM", "Completed")]
    folder = write_delivery(spark, str(tmp_path / "raw"), {"bank_transactions": bad})
    out = str(tmp_path / "star")
    with pytest.raises(Exception, match="cannot parse"):
        jobs.star_schema_full_refresh(spark, folder, out).collect()
    assert spark.read.parquet(os.path.join(out, "_refresh_audit")).count() == 0


def test_register_star_views(spark, edge):
    counts = dict((r.view_name, r.row_count) for r in jobs.register_star_views(spark, edge).collect())
    assert counts == {"dim_customer": 7, "dim_account": 5, "dim_date": 6,
                      "fact_transactions": 7, "fact_monthly_kpis": 4, "branch_targets": 5}
    got = spark.sql("SELECT sum(total_transactions) AS n FROM fact_monthly_kpis").first().n
    assert got == 7


def test_star_csv_export(spark, edge, tmp_path):
    out = str(tmp_path / "csv")
    report = {r.table_name: (r.header, r.row_count) for r in jobs.star_csv_export(spark, edge, out).collect()}
    assert report["fact_transactions"] == (
        "transaction_id,date,account_id,customer_id,product,type,amount,channel,status,"
        "region,branch,segment", 7)
    text = "".join(open(p, encoding="utf-8").read()
                   for p in sorted(glob.glob(os.path.join(out, "dim_account", "*.csv"))))
    assert text.splitlines()[0] == report["dim_account"][0]
    assert "5000.00" in text and "-0.01" in text
    fact_text = "".join(open(p, encoding="utf-8").read()
                        for p in glob.glob(os.path.join(out, "fact_transactions", "*.csv")))
    assert '" Retail "' in fact_text or " Retail " in fact_text


def test_kpi_report_suite(spark, edge, tmp_path):
    counts = dict((r.report_name, r.row_count)
                  for r in jobs.kpi_report_suite(spark, edge, str(tmp_path / "suite")).collect())
    assert counts == {
        "revenue_vs_target": 3, "revenue_by_product_channel": 5, "segment_analysis": 5,
        "regional_performance": 3, "channel_mix": 4, "top_customers": 5, "mom_growth": 4,
        "account_status_summary": 5, "data_quality_report": 4,
    }
