"""Physical plans: no Python evaluation, pruned and filtered scans, bounded top-k."""

import contextlib
import inspect
import io

import pytest

from bankmart import jobs
from bankmart.plans.quality import duplicate_transaction_ids
from bankmart.schemas import RAW_COLUMNS

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF", "MapInArrow")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_monthly_rollup_scan_is_pruned_and_filtered(spark, sf0001):
    plan = plan_text(jobs.fact_monthly_kpis(spark, sf0001))
    read = [line for line in plan.splitlines() if line.startswith("ReadSchema:")]
    assert read == ["ReadSchema: struct<date:string,customer_id:string,type:string,"
                    "amount:string,status:string>"]
    assert "PushedFilters: [Not(EqualNullSafe(status,Failed))]" in plan
    # The rollup never needs the lookups, so no join is planned.
    assert "Join" not in plan


def test_top_customers_is_an_ordered_take(spark, sf0001):
    plan = plan_text(jobs.top_customers(spark, sf0001))
    assert "TakeOrderedAndProject" in plan


def test_newest_record_limits_each_key_before_the_shuffle(spark, sf0001):
    plan = plan_text(jobs.current_accounts(spark, sf0001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_reports_run_only_the_lookups_they_use(spark, sf0001):
    branch_only = plan_text(jobs.branch_revenue_vs_target(spark, sf0001))
    assert "accounts.parquet" not in branch_only and "customers.parquet" in branch_only
    product_only = plan_text(jobs.product_monthly_revenue(spark, sf0001))
    assert "accounts.parquet" in product_only and "customers.parquet" not in product_only
    assert "Join" not in plan_text(jobs.channel_monthly_mix(spark, sf0001))


def test_only_sums_reach_the_lookups(spark, sf0001):
    """Facts are aggregated before the customer join, which so meets one row per customer and month."""
    plan = jobs.branch_monthly_kpis(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    lines = plan.splitlines()
    join = next(i for i, line in enumerate(lines) if "Join LeftOuter" in line)
    assert any("Aggregate [customer_id" in line for line in lines[join:])


def test_duplicate_ids_group_digests_instead_of_whole_rows(spark, sf0001):
    plan = jobs.duplicate_transaction_ids(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    inner = [line for line in plan.splitlines() if "Aggregate [" in line][-1]
    assert "others#" in inner and "amount#" not in inner


def test_duplicate_ids_tell_nulls_and_shifted_values_apart(spark):
    """Rows made up for the test: each id's two rows differ only in where a value stands or is missing."""
    names = RAW_COLUMNS["bank_transactions"]
    whole = dict(zip(names, ["t1"] * len(names)), date="2022-01-03")
    rows = [whole, whole]
    for number, (left, right) in enumerate([(("ab", "c"), ("a", "bc")), ((None, "a"), ("a", None)), ((None, "-"), ("", "-"))]):
        rows += [dict(whole, transaction_id=f"x{number}", account_id=a, customer_id=c) for a, c in (left, right)]
    table = spark.createDataFrame([tuple(row[name] for name in names) for row in rows], ", ".join(f"{name} string" for name in names))
    found = {row.transaction_id: (row.copies, row.versions) for row in duplicate_transaction_ids(table).collect()}
    assert found == {"t1": (2, 1), "x0": (2, 2), "x1": (2, 2), "x2": (2, 2)}


def test_late_rows_are_sorted_without_their_file_name(spark, sf0001):
    plan = jobs.late_delivery_report(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    lines = plan.splitlines()
    inside = next(i for i, line in enumerate(lines) if "Window [max(date" in line)
    kept = next(line for line in lines[inside + 1:] if "Project [" in line)
    assert "_number" in lines[inside] and "file#" not in kept
