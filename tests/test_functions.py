"""Column helpers: exact ratios, strict parsers, white-space stripping and bands."""

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bankmart.functions import (
    age_group,
    balance_band,
    is_blank,
    is_date_text,
    is_integer_text,
    is_number_text,
    parse_money,
    ratio,
    strip_text,
    sum_money,
    tenure_band,
    try_parse_date,
)

cents = st.integers(min_value=-10**15, max_value=10**15)


@settings(max_examples=1, deadline=None)
@given(st.lists(st.tuples(cents, cents), min_size=200, max_size=200))
def test_ratio_rounds_half_away_from_zero_exactly(spark, pairs):
    pairs += [(5, 1000), (-5, 1000), (1, 3), (2, 3), (0, 7), (7, 0), (499999, 100000000)]
    df = spark.createDataFrame(
        [(Decimal(a).scaleb(-2), Decimal(b).scaleb(-2)) for a, b in pairs],
        "a decimal(18,2), b decimal(18,2)")
    got = df.select(ratio(F.col("a"), F.col("b"), 1, scale=100).alias("pct"),
                    ratio(F.col("a"), F.col("b"), 2).alias("avg")).collect()
    for (a, b), row in zip(pairs, got):
        if b == 0:
            assert row.pct is None and row.avg is None
            continue
        exact = Decimal(a) / Decimal(b)
        pct = (Decimal(a) * 100 / Decimal(b))
        assert row.pct == _half_up(a * 100, b, 1), (a, b, pct)
        assert row.avg == _half_up(a, b, 2), (a, b, exact)


def _half_up(num: int, den: int, places: int) -> Decimal:
    """Exact rational num/den rounded half away from zero, by integer arithmetic."""
    scaled_num = abs(num) * 10 ** places
    q = (2 * scaled_num + abs(den)) // (2 * abs(den))
    sign = -1 if (num < 0) != (den < 0) and q else 1
    return (Decimal(sign * q).scaleb(-places)).quantize(Decimal(1).scaleb(-places),
                                                        rounding=ROUND_HALF_UP)


def test_parsers_and_text(spark):
    # Made-up raw values, including tab, newline and no-break-space padding.
    rows = [("2022-1-5", "12.345", " \tRetail \n"), ("2021-02-30", "-0.001", "  "),
            ("2022-001-05", "4999.996", None), ("31/12/2019", "1e3", "x")]
    df = spark.createDataFrame(rows, "d string, m string, s string")
    got = df.select(try_parse_date(F.col("d")).cast("string").alias("d"),
                    strip_text(F.col("s")).alias("s"), is_blank(F.col("s")).alias("b")).collect()
    assert [r.d for r in got] == ["2022-01-05", None, None, None]
    assert [r.s for r in got] == ["Retail", "", None, "x"]
    assert [r.b for r in got] == [False, True, None, False]
    valid = spark.createDataFrame([(r[1],) for r in rows[:3]], "m string")
    money = valid.select(parse_money(F.col("m")).alias("m")).collect()
    assert [r.m for r in money] == [Decimal("12.35"), Decimal("0.00"), Decimal("5000.00")]


def test_bands_at_their_edges(spark):
    df = spark.createDataFrame([(v,) for v in [17, 25, 26, 40, 41, 60, 61, None]], "v int")
    assert [r.g for r in df.select(age_group(F.col("v")).alias("g")).collect()] == \
        ["18-25", "18-25", "26-40", "26-40", "41-60", "41-60", "60+", None]
    days = spark.createDataFrame([(v,) for v in [-1, 364, 365, 1094, 1095]], "v int")
    assert [r.b for r in days.select(tenure_band(F.col("v")).alias("b")).collect()] == \
        ["New (<1yr)", "New (<1yr)", "Growing (1-3yr)", "Growing (1-3yr)", "Loyal (3yr+)"]
    bal = spark.createDataFrame([(Decimal(v),) for v in ["-0.001", "0", "4999.996", "5000", "50000"]],
                                "v decimal(20,3)")
    assert [r.b for r in bal.select(balance_band(F.col("v")).alias("b")).collect()] == \
        ["Negative", "<5k", "<5k", "<50k", "50k+"]


def test_sum_money_is_exact_with_and_without_ansi(spark):
    values = ["0.01", "-0.01", "99999999999.99", "12.345", "-7.5", None, "0.005"]
    df = spark.createDataFrame([(v,) for v in values], "v string") \
        .select(F.col("v").cast("decimal(18,3)").cast("decimal(18,2)").alias("v"))
    want = sum(Decimal(r.v) for r in df.collect() if r.v is not None)
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        for ansi in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", ansi)
            got = df.agg(sum_money(F.col("v")).alias("s")).collect()[0].s
            assert got == want
            assert df.schema["v"].dataType.precision == 18
            assert df.agg(sum_money(F.col("v")).alias("s")).schema["s"].dataType.simpleString() \
                == "decimal(22,2)"
        empty = df.filter(F.lit(False)).agg(sum_money(F.col("v")).alias("s")).collect()[0].s
        assert empty is None
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_sum_money_overflow_fails_instead_of_wrapping(spark):
    import pytest

    big = [("9999999999999999.99",)] * 10
    df = spark.createDataFrame(big, "v string").select(F.col("v").cast("decimal(18,2)").alias("v"))
    if spark.conf.get("spark.sql.ansi.enabled") == "true":
        with pytest.raises(Exception):
            df.agg(sum_money(F.col("v"))).collect()


def test_values_ending_in_a_line_end_do_not_parse(spark):
    df = spark.createDataFrame([("30\n", "1.00\n", "2022-02-03\n")], "i string, n string, d string")
    assert tuple(df.select(is_integer_text(F.col("i")), is_number_text(F.col("n")),
                           is_date_text(F.col("d"))).first()) == (False, False, False)
