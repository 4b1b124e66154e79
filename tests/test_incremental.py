"""Upserts and keyed rollups: merged deliveries equal a full rebuild, and replays change nothing."""

import os

import pytest
from pyspark.sql import functions as F

from bankmart import jobs
from bankmart.sources import load_raw, read_raw_table, table_path
from tests.fixtures import write_delivery


@pytest.fixture(scope="module")
def edge(spark, tmp_path_factory):
    return write_delivery(spark, str(tmp_path_factory.mktemp("edge")))


def ordered(spark, folder, name):
    return read_raw_table(spark, table_path(folder, name), name, row_order=True)


def split(df, cut):
    """Two deliveries: rows before and from stored position ``cut``."""
    return (df.filter(F.col("_row_order.row") < cut), df.filter(F.col("_row_order.row") >= cut))


def test_failed_row_with_an_impossible_date_stops_the_fact(spark, tmp_path):
    row = ("t1", "2022-02-30", "a1", "c1", "Fee", "1.00", "ATM", "Failed")
    folder = write_delivery(spark, str(tmp_path), {"bank_transactions": [row]})
    with pytest.raises(Exception, match="2022-02-30"):
        jobs.fact_transactions(spark, folder).collect()
