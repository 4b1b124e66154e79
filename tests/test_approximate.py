"""Approximate queries against exact answers, within their stated error bounds."""

import math
from collections import defaultdict

from pyspark.sql import functions as F

from bankmart import jobs
from tests.oracle import duck_connection
from bankmart.plans import sql as reference_sql


def test_approx_monthly_active_customers_within_five_percent(spark, sf001):
    approx = {r.month: r.approx_active_customers
              for r in jobs.approx_monthly_active_customers(spark, sf001).collect()}
    exact = {r.month: r.n for r in jobs.fact_transactions(spark, sf001)
             .selectExpr("date_format(date, 'yyyy-MM') AS month", "customer_id")
             .groupBy("month").agg(F.count_distinct("customer_id").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    for month, n in exact.items():
        assert abs(approx[month] - n) <= 0.05 * n, (month, approx[month], n)


def test_amount_quantiles_within_one_percent_of_rank(spark, sf001):
    con = duck_connection(sf001)
    fact_sql = reference_sql.load("fact_transactions")
    amounts = defaultdict(list)
    for type_, amount in con.sql(f"SELECT type, amount FROM ({fact_sql})").fetchall():
        amounts[type_].append(amount)
    got = {r.type: r for r in jobs.amount_quantiles_by_type(spark, sf001).collect()}
    assert got.keys() == amounts.keys()
    for type_, values in amounts.items():
        values.sort()
        n = len(values)
        row = got[type_]
        assert row.transactions == n
        for q, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            exact_rank = max(1, math.ceil(q * n))
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks, (type_, q, value)
            assert min(abs(r - exact_rank) for r in ranks) <= 0.01 * n + 1e-9, (type_, q)
