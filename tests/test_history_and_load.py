"""Hand-worked rows for reports that depend on stored order, on runs of months or on hours."""

import datetime
from decimal import Decimal

import pytest

from bankmart import jobs
from bankmart.plans import closures, customers, deliveries, load
from bankmart.schemas import RAW_COLUMNS
from tests.fixtures import schema, write_delivery


def table(spark, tmp_path, name, rows):
    """Rows stored in list order, so that newest records follow it."""
    return jobs.load_raw(spark, write_delivery(spark, str(tmp_path), {name: rows})).table(name)


def result(df):
    return [tuple(str(v) if isinstance(v, Decimal) else v for v in row) for row in df.collect()]


def transaction(number, date, status="Completed", **values):
    row = {"transaction_id": f"t{number}", "date": date, "account_id": "a1", "customer_id": "c1", "type": "Fee",
           "amount": "1.00", "channel": "ATM", "status": status} | values
    return tuple(row[column] for column in RAW_COLUMNS["bank_transactions"])


@pytest.mark.parametrize("block_rows", [1, 2, 3, 100])
def test_late_rows_count_from_the_latest_date_before_them(spark, tmp_path, block_rows):
    dates = ["2022-01-30", "2022-2-3", "2022-01-31", "2022-02-01", "2022-02-03", "2022-03-01", "2022-01-30"]
    rows = [transaction(i, date, "Failed" if i == 2 else "Completed") for i, date in enumerate(dates)]
    found = deliveries.late_delivery_report(table(spark, tmp_path, "bank_transactions", rows), block_rows)
    # January: 3 and 30 days late, both after the month had ended. February: 2 days, within it.
    assert result(found) == [("2022-01", 3, 2, 2, "16.50", 30), ("2022-02", 3, 1, 0, "2.00", 2), ("2022-03", 1, 0, 0, None, None)]


def test_surplus_revenue_of_repeated_rows(spark, tmp_path):
    rows = [transaction(1, "2022-01-01", amount="10.00")] * 3 + [
        transaction(1, "2022-01-01", amount="5.00"), transaction(2, "2022-01-02", type="Transfer"),
        transaction(2, "2022-01-02", type="Transfer"), transaction(3, "2022-02-01", "Failed")]
    found = deliveries.redelivered_revenue_monthly(table(spark, tmp_path, "bank_transactions", rows))
    assert result(found) == [("2022-01", 3, "35.00", "20.00", "15.00", "133.33")]


def test_versions_are_runs_of_equal_values(spark, tmp_path):
    def row(segment, region="North", customer="c1"):
        return (customer, "n", segment, "30", region, "b", "2020-01-01")

    rows = [row("Retail"), row(" Retail\t"), row("Wealth"), row("Wealth", None), row("Wealth", None), row("Retail"), row(None, customer="c2")]
    found = sorted(result(customers.customer_history(table(spark, tmp_path, "customers", rows))))
    assert found == [("c1", 1, "Retail", "North", "b", 2, False), ("c1", 2, "Wealth", "North", "b", 1, False),
                     ("c1", 3, "Wealth", None, "b", 2, False), ("c1", 4, "Retail", "North", "b", 1, True),
                     ("c2", 1, None, "North", "b", 1, True)]


@pytest.mark.parametrize("count", [3, 10, 23])
def test_deciles_differ_by_one_customer_at_most(spark, count):
    rows = [(f"c{i:02}", "Fee" if i else "Transfer", Decimal(i // 2), datetime.date(2022, 1, 1)) for i in range(count)]
    fact = spark.createDataFrame(rows, "customer_id string, type string, amount decimal(18,2), date date").repartition(5)
    found = customers.customer_revenue_deciles(fact).collect()
    order = sorted(rows, key=lambda r: (-r[2] if r[1] == "Fee" else 0, r[0]))
    sizes = [count // 10 + (i < count % 10) for i in range(10)]
    want, start = [], 0
    for decile, size in enumerate(sizes, 1):
        if size:
            values = [r[2] if r[1] == "Fee" else Decimal(0) for r in order[start:start + size]]
            want.append((decile, size, sum(values), min(values), max(values)))
        start += size
    assert [tuple(r)[:5] for r in found] == want


def test_churn_covers_every_month_between_closures(spark, tmp_path):
    accounts = [("a1", "c1", "Savings", "1", "1", "2021-12-31", "Active"), ("a2", "c1", "Savings", "1", "1", "2022-2-1", "Closed"),
                ("a3", "c1", "Savings", "1", "1", "2022-01-05", "Closed"), ("a4", "c1", "Savings", "1", "1", "unknown", "Active"),
                ("a5", "c1", "Savings", "1", "1", "2022-05-01", "Active")]
    gone = [("a3", "c1", "Savings", "2022-01-05", "2022-01-20", None), ("a3", "c1", "Savings", "2022-01-05", "2022-04-02", None),
            ("a6", "c1", "Savings", "2021-01-01", "2022-01-31", None), ("a7", "c1", "Savings", "2022-03-01", "2022-02-01", None)]
    # a2 closed at an unknown time, a4 opened at one, and a7 closed before it opened.
    raw = jobs.load_raw(spark, write_delivery(spark, str(tmp_path), {"accounts": accounts, "account_closures": gone}))
    assert result(closures.account_churn_monthly(raw.accounts, raw.account_closures)) == [
        ("2022-01", 2, 1, 1, "50.00"), ("2022-02", 2, 0, 0, "0.00"), ("2022-03", 2, 0, 0, "0.00"), ("2022-04", 2, 0, 1, "50.00")]
    assert sorted(result(closures.tenure_at_close(raw.account_closures))) == [
        ("Savings", "Growing (1-3yr)", 1, "50.0", "395.0"), ("Savings", "New (<1yr)", 1, "50.0", "87.0")]


def test_load_by_hour(spark):
    rows = [transaction(i, date, channel=channel) for i, (date, channel) in enumerate(
        [("2022-01-03", "ATM"), ("2022-01-03", "ATM"), ("2022-01-10", "ATM"), ("2022-01-10", "ATM"), ("2022-01-10", None)])]
    times = [("t0", "9:05", "x"), ("t1", "09:59", "x"), ("t2", "9:00", "x"), ("t3", "24:00", "x"), ("t4", "10:00", None)]
    facts = spark.createDataFrame(rows, schema("bank_transactions"))
    served = spark.createDataFrame(times, schema("transaction_times"))
    assert sorted(result(load.hourly_channel_load(facts, served)), key=str) == [
        ("ATM", 9, 3, "75.0", 2), ("ATM", None, 1, "25.0", 1), (None, 10, 1, "100.0", 1)]
    assert result(load.branch_hourly_load(facts, served)) == [("x", 1, 9, 3, 2, "1.50")]


def test_products_held_together(spark, tmp_path):
    rows = [(f"a{i}", owner, product, "1", "1", "2020-01-01", "Active") for i, (owner, product) in enumerate([
        ("c1", "Savings"), ("c1", "Savings"), ("c1", "Mortgage"), ("c1", "Card"), ("c2", "Mortgage"), ("c2", "Savings"),
        (None, "Card"), ("c3", None), ("c3", "Card")])]
    folder = write_delivery(spark, str(tmp_path), {"accounts": rows})
    assert sorted(result(jobs.product_cross_holding(spark, folder))) == [
        ("Card", "Mortgage", 1), ("Card", "Savings", 1), ("Mortgage", "Savings", 2)]


def test_cube_counts_a_customer_once_per_slice(spark, tmp_path):
    rows = [transaction(1, "2022-01-01"), transaction(2, "2022-02-01", channel="Online"), transaction(3, "2022-02-01", customer_id="c2"),
            transaction(4, "2022-02-01", customer_id=None, type="Transfer"), transaction(5, "2022-02-01", customer_id="c9")]
    found = jobs.dashboard_kpi_cube(spark, write_delivery(spark, str(tmp_path), {"bank_transactions": rows}))
    slices = {tuple(r)[:5]: tuple(str(v) for v in r[5:]) for r in found.collect()}
    assert slices["", None, None, None, None] == ("4.00", "5", "3")
    assert slices["region", None, "North", None, None] == ("3.00", "3", "2")
    assert slices["region,segment", None, "Unknown", "Unknown", None] == ("1.00", "2", "1")
    assert slices["month,channel", "2022-02", None, None, "ATM"] == ("2.00", "3", "2")
    assert len({key[0] for key in slices}) == 16


def test_growth_drivers_add_up(spark, tmp_path):
    paid = {"2022-01-01": {"c1": 10, "c2": 5, None: 2}, "2022-03-01": {"c1": 4, None: 3, "c3": 7}}
    rows = [transaction(i, date, customer_id=customer, amount=f"{amount}.00")
            for date, amounts in paid.items() for i, (customer, amount) in enumerate(amounts.items())]
    found = jobs.revenue_growth_drivers(spark, write_delivery(spark, str(tmp_path), {"bank_transactions": rows}))
    assert result(found) == [("2022-01", "17.00", None, None, None, None, None),
                             ("2022-03", "14.00", "17.00", "7.00", "-5.00", "1.00", "-6.00")]
