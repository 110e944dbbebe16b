"""Column functions: pricing, exact rounding, parsing, calendar."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescope.functions import calendar, parsing, pricing
from salescope.functions.decimals import round_pct, round_ratio

MONEY = T.DecimalType(12, 2)


def test_line_pricing_edge_cases(spark):
    cases = [  # price, discount -> net, discount amount, tier
        ("100.00", "0.00", "100.00", "0.00", "No Promotion"),
        ("100.00", "0.04", "96.00", "4.00", "Low Discount"),
        ("10.10", "0.05", "9.60", "0.51", "Medium Discount"),
        ("100.00", "0.07", "93.00", "7.00", "Medium Discount"),
        ("100.00", "0.08", "92.00", "8.00", "High Discount"),
        ("100.00", "-0.01", "101.00", "-1.00", "Low Discount"),
        ("100.00", None, None, None, "High Discount"),
    ]
    schema = T.StructType([T.StructField("p", MONEY), T.StructField("d", MONEY)])
    df = spark.createDataFrame([(Decimal(p), Decimal(d) if d else None) for p, d, *_ in cases], schema)
    out = df.select(pricing.net_revenue("p", "d").alias("n"), pricing.discount_amount("p", "d").alias("a"),
                    pricing.promotion_tier("d").alias("t")).collect()
    for row, (_, _, n, a, t) in zip(out, cases):
        assert row.n == (Decimal(n) if n else None)
        assert row.a == (Decimal(a) if a else None)
        assert row.t == t


def test_net_and_discount_round_separately(spark):
    # 10.10 * 0.05 = 0.505: both round half up, so they exceed the price by a cent.
    df = spark.createDataFrame([(Decimal("10.10"), Decimal("0.05"))],
                               T.StructType([T.StructField("p", MONEY), T.StructField("d", MONEY)]))
    r = df.select(pricing.net_revenue("p", "d").alias("n"), pricing.discount_amount("p", "d").alias("a")).first()
    assert r.n + r.a == Decimal("10.11")


def _expected_ratio(n: Decimal, d: Decimal):
    if d == 0:
        return None
    q = abs(n) / abs(d)
    r = q.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return -r if (n < 0) != (d < 0) and r != 0 else r


cents = st.integers(min_value=-10**12, max_value=10**12).map(lambda c: Decimal(c).scaleb(-2))


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(cents, cents), min_size=1, max_size=40))
def test_round_ratio_is_exact(spark, pairs):
    schema = T.StructType([T.StructField("n", T.DecimalType(28, 2)), T.StructField("d", T.DecimalType(28, 2))])
    rows = spark.createDataFrame(pairs, schema).select("n", "d", round_ratio("n", "d").alias("r")).collect()
    import decimal
    with decimal.localcontext() as ctx:
        ctx.prec = 80
        for r in rows:
            assert r.r == _expected_ratio(r.n, r.d), (r.n, r.d, r.r)


def test_round_ratio_halves_and_nulls(spark):
    schema = T.StructType([T.StructField("n", T.DecimalType(28, 2)), T.StructField("d", T.DecimalType(28, 2))])
    data = [(Decimal("1.00"), Decimal("8.00")),    # 0.125 -> 0.13
            (Decimal("-1.00"), Decimal("8.00")),   # -0.125 -> -0.13
            (Decimal("1.00"), Decimal("0.00")),    # zero divisor -> null
            (None, Decimal("1.00")), (Decimal("1.00"), None),
            (Decimal("2.00"), Decimal("3.00"))]    # 0.666.. -> 0.67
    out = [r.r for r in spark.createDataFrame(data, schema).select(round_ratio("n", "d").alias("r")).collect()]
    assert out == [Decimal("0.13"), Decimal("-0.13"), None, None, None, Decimal("0.67")]
    pct = spark.createDataFrame([(Decimal("1.00"), Decimal("3.00"))], schema) \
        .select(round_pct("n", "d").alias("p")).first().p
    assert pct == Decimal("33.33")


def test_parsers_on_hand_typed_text(spark):
    # made-up upload text for the test
    rows = [(" 42 ", " 1.234,5 ", "2024-02-29", "x"), ("#N/A", "1234,56", "29/02/2024 ", "x"),
            ("", " 99.9 ", "20240229", "x"), (None, "n/a", "unknown", "x"), ("7.5", "", "2024-13-01", "x"),
            ("-3", "12345678901.00", "31/04/2024", "x")]
    df = spark.createDataFrame(rows, "a string, b string, c string, z string")
    out = df.select(parsing.parse_long("a").alias("k"), parsing.parse_money("b").alias("m"),
                    parsing.parse_date("c").alias("d")).collect()
    assert [r.k for r in out] == [42, None, None, None, None, -3]
    assert [r.m for r in out] == [None, Decimal("1234.56"), Decimal("99.90"), None, None, None]
    assert [r.d for r in out] == [dt.date(2024, 2, 29), dt.date(2024, 2, 29), dt.date(2024, 2, 29),
                                  None, None, None]


def test_calendar_attributes(spark):
    df = spark.createDataFrame([(dt.date(2000, 2, 29), dt.datetime(2000, 3, 8, 23, 59))], "d date, t timestamp_ntz")
    r = df.select(calendar.month_start("d").alias("ms"), calendar.quarter_start("d").alias("qs"),
                  calendar.month_name("d").alias("mn"), calendar.quarter_label("d").alias("ql"),
                  calendar.whole_days_since("d", "t").alias("lag"),
                  calendar.months_between_starts(F.lit(dt.date(2001, 1, 1)), "d").alias("mb")).first()
    assert (r.ms, r.qs, r.mn, r.ql, r.lag, r.mb) == (dt.date(2000, 2, 1), dt.date(2000, 1, 1), "Feb", "Q1", 8, 11)
