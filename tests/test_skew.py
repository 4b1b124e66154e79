"""Hot keys: Spark splits them across tasks, and the rows stay those of a plain join.

One account and its owner carry 40% of the transactions, as a clearing account
might. With broadcasts off and low skew thresholds, the executed plan must show
split joins. All ids and amounts below are made up for the test.
"""

import contextlib

import pytest

from bankmart import jobs
from bankmart.operators import spread_join
from bankmart.plans import pipeline
from tests.fixtures import write_delivery

CUSTOMERS = [(f"c{i}", f"n{i}", "Retail", "30", "North", "n1", "2020-01-01") for i in range(40)]
ACCOUNTS = [(f"a{i}", f"c{i}", "Savings", "10.00", "1", "2020-01-01", "Active") for i in range(40)]


def _transactions():
    rows = []
    for i in range(2000):
        hot = i % 5 < 2
        account, customer = ("a0", "c0") if hot else (f"a{i % 40}", f"c{(i * 7) % 40}")
        rows.append((f"t{i}", f"2022-{1 + i % 12:02d}-{1 + i % 28:02d}", account, customer,
                     "Deposit" if i % 3 else "Fee", f"{i % 97}.{i % 100:02d}", "Online",
                     "Completed"))
    return rows


SKEWED = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
}


@contextlib.contextmanager
def settings(spark, conf):
    before = {k: spark.conf.get(k, None) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = write_delivery(spark, str(tmp_path_factory.mktemp("skewed")), {
        "customers": CUSTOMERS, "accounts": ACCOUNTS, "bank_transactions": _transactions()})
    return path


def test_hot_keys_are_split_and_rows_match(spark, folder):
    want = sorted(tuple(r) for r in jobs.fact_transactions(spark, folder).collect())
    with settings(spark, SKEWED):
        transactions = jobs.Star(spark, folder).raw.bank_transactions.repartition(6)
        owners = jobs.current_accounts(spark, folder).selectExpr("account_id AS known", "product")
        joined = spread_join(transactions, owners, "account_id", "known", "left")
        count = len(joined.collect())
        plan = joined._jdf.queryExecution().executedPlan().toString()
        got = sorted(tuple(r) for r in jobs.fact_transactions(spark, folder).collect())
    assert "SortMergeJoin(skew=true)" in plan
    assert count == len(got) == 2000
    assert got == want


@pytest.mark.parametrize("query", [jobs.fact_transactions, jobs.account_owner_mismatch])
def test_busy_accounts_are_not_sorted(spark, folder, query):
    """A task that sorts the rows of a busy account needs memory for all of them."""
    with settings(spark, SKEWED):
        plan = query(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_spread_join_equals_plain_join(spark, how):
    large = spark.createDataFrame([(k, i) for i, k in enumerate(["k1"] * 20 + [None] * 5 + ["k2", "k3"])], "key string, n int")
    small = spark.createDataFrame([("k1", 1), ("k2", 2), (None, 3)], "skey string, v int")
    want = large.join(small, large["key"] == small["skey"], how)
    assert sorted(map(str, spread_join(large, small, "key", "skey", how).collect())) == sorted(map(str, want.collect()))


@pytest.mark.parametrize("own, used", [(None, "64m"), ("1k", "1k")])
def test_refresh_splits_busy_accounts_early_unless_the_session_sets_a_limit(spark, folder, tmp_path, monkeypatch, own, used):
    key = "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes"
    seen, build = [], pipeline.build_star

    class Noted(dict):
        def __getitem__(self, name):
            seen.append(spark.conf.get(key))
            return super().__getitem__(name)

    monkeypatch.setattr(pipeline, "build_star", lambda raw: Noted(build(raw)))
    with settings(spark, {key: own} if own else {}):
        jobs.star_schema_full_refresh(spark, folder, str(tmp_path / "star"))
        assert spark.conf.get(key, None) == own
    assert seen == [used] * 4
