"""Baskets, models and estimates against brute force, exact answers and
held-out accuracy on inputs built by the tests."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from decimal import Decimal

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql import types as T

from helpers import data_dir
from salescope.plans import baskets, estimates
from salescope.plans.enrichment import load_sales

SALES = T.StructType([
    T.StructField("order_id", T.LongType()), T.StructField("customer_id", T.LongType()),
    T.StructField("product_id", T.LongType()), T.StructField("market_segment", T.StringType()),
    T.StructField("product_type", T.StringType()), T.StructField("quantity", T.DecimalType(12, 2)),
    T.StructField("discount_rate", T.DecimalType(12, 2)), T.StructField("net_revenue", T.DecimalType(18, 2)),
    T.StructField("order_date", T.DateType()), T.StructField("order_month", T.DateType()),
    T.StructField("promotion_tier", T.StringType()),
])


def _row(**kw):
    return tuple(kw.get(f.name) for f in SALES.fields)


def test_frequent_sets_match_brute_force(spark):
    rng = random.Random(11)
    baskets_ = {o: rng.sample(range(1, 9), rng.randint(1, 5)) for o in range(300)}
    rows = [_row(order_id=o, product_id=p) for o, items in baskets_.items() for p in items]
    rows += [_row(order_id=0, product_id=baskets_[0][0])]  # a repeated line
    sales = spark.createDataFrame(rows, SALES)
    got = {tuple(r.product_ids): r.order_count for r in baskets.frequent_sets(sales).collect()}
    min_count = max(2, -(-5 * 300 // 1000))
    expect = {}
    for items in baskets_.values():
        s = sorted(set(items))
        for k in range(2, len(s) + 1):
            for combo in itertools.combinations(s, k):
                expect[combo] = expect.get(combo, 0) + 1
    expect = {k: v for k, v in expect.items() if v >= min_count}
    assert got == expect


def test_pair_affinity_brute_force(spark):
    rng = random.Random(12)
    baskets_ = {o: rng.sample(range(1, 12), rng.randint(1, 4)) for o in range(200)}
    rows = [_row(order_id=o, product_id=p) for o, items in baskets_.items() for p in items]
    out = {(r.product_a, r.product_b): r for r in baskets.pair_affinity(spark.createDataFrame(rows, SALES)).collect()}
    single = {}
    pair = {}
    for items in baskets_.values():
        for p in items:
            single[p] = single.get(p, 0) + 1
        for a, b in itertools.combinations(sorted(items), 2):
            pair[(a, b)] = pair.get((a, b), 0) + 1
    expect = {k: v for k, v in pair.items() if v >= 3}
    assert set(out) == set(expect)
    for (a, b), r in out.items():
        assert r.together_orders == expect[(a, b)]
        assert abs(r.lift - expect[(a, b)] * 200 / (single[a] * single[b])) < 1e-9


def test_estimates_within_bounds(spark):
    sales = load_sales(spark, data_dir("sf0.01"))
    exact = {r.order_month: r.n for r in sales.where(F.col("order_month").isNotNull())
             .groupBy("order_month").agg(F.countDistinct("customer_id").alias("n")).collect()}
    for r in estimates.distinct_buyers_monthly(sales).collect():
        assert abs(r.approx_customers - exact[r.order_month]) <= 0.05 * exact[r.order_month]
    n = sales.count()
    counts = {r.product_id: r.c for r in sales.groupBy("product_id").agg(F.count(F.lit(1)).alias("c")).collect()}
    heavy = {r.product_id: r.est_lines for r in estimates.heavy_products(sales).collect()}
    assert {p for p, c in counts.items() if c >= 0.01 * n} <= set(heavy)
    assert all(counts[p] >= 0.009 * n and abs(heavy[p] - counts[p]) <= 0.001 * n for p in heavy)


def test_sampled_estimate_on_large_built_table(spark):
    n = 400_000
    lines = spark.range(n).select(
        F.when(F.col("id") % 4 == 0, "No Promotion").otherwise("High Discount").alias("promotion_tier"),
        ((F.col("id") % 1000) / 10 + 1).cast("decimal(18,2)").alias("net_revenue"))
    exact = {r.promotion_tier: float(r.s) for r in lines.groupBy("promotion_tier")
             .agg(F.sum("net_revenue").alias("s")).collect()}
    for r in estimates.sampled_tier_revenue(lines).collect():
        assert abs(float(r.est_revenue) - exact[r.promotion_tier]) <= 0.1 * exact[r.promotion_tier]


def test_approx_quantiles_within_rank_error(spark):
    from salescope.plans import products
    sales = load_sales(spark, data_dir("odd"))
    values = {}
    for r in products.order_values(sales).collect():
        values.setdefault(r.market_segment, []).append(r.order_value)
    out = products.approx_percentiles(sales).collect()
    assert {r.market_segment for r in out} == set(values)
    for r in out:
        v = sorted(values[r.market_segment])
        n = len(v)
        assert r.order_count == n
        for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            got = getattr(r, name)
            positions = [i + 1 for i, x in enumerate(v) if x == got]
            assert positions, (name, got)
            # within 1% of n in rank, or one rank where 1% of n is under one
            allowed = max(0.01 * n, 1.0)
            assert min(abs(p - q * n) for p in positions) <= allowed + 1e-9, (name, q, n, positions)


def test_preview_rows_come_from_the_source(spark):
    from collections import Counter
    from salescope.plans import quality
    root = data_dir("odd")
    preview = [tuple(r) for r in quality.source_preview(spark, root).collect()]
    source = Counter(tuple(r) for r in load_orders(spark, root).collect())
    assert len(preview) == 10
    for row, n in Counter(preview).items():
        assert source[row] >= n


def load_orders(spark, root):
    from salescope.sources.tables import SourceTables
    return SourceTables(spark, root).orders
