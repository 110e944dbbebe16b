"""Small cases of the analyses, star model and quality checks."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescope.plans import analyses, customers, products, quality, reporting, star
from salescope.plans.enrichment import enrich_sales
from salescope.sources import schemas

D = Decimal


def _sales(spark, rows, cols):
    """Enriched-sales-shaped rows from (col -> value) dicts, other columns null."""
    schema = T.StructType([
        T.StructField("order_id", T.LongType()), T.StructField("customer_id", T.LongType()),
        T.StructField("customer_name", T.StringType()), T.StructField("market_segment", T.StringType()),
        T.StructField("product_id", T.LongType()), T.StructField("product_name", T.StringType()),
        T.StructField("manufacturer", T.StringType()), T.StructField("product_type", T.StringType()),
        T.StructField("quantity", T.DecimalType(12, 2)), T.StructField("gross_revenue", T.DecimalType(12, 2)),
        T.StructField("discount_rate", T.DecimalType(12, 2)), T.StructField("net_revenue", T.DecimalType(18, 2)),
        T.StructField("discount_amount", T.DecimalType(18, 2)), T.StructField("order_date", T.DateType()),
        T.StructField("order_month", T.DateType()), T.StructField("order_year", T.IntegerType()),
        T.StructField("promotion_tier", T.StringType()), T.StructField("ship_mode", T.StringType()),
        T.StructField("nation_id", T.IntegerType()),
    ])
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def test_month_over_month_growth(spark):
    months = [(dt.date(2020, 1, 1), "100"), (dt.date(2020, 2, 1), "150"), (dt.date(2020, 4, 1), "0"),
              (dt.date(2020, 5, 1), "50")]
    sales = _sales(spark, [{"order_id": i, "market_segment": "S", "order_month": m, "net_revenue": D(v)}
                           for i, (m, v) in enumerate(months)], None)
    out = analyses.month_over_month_growth(sales).collect()
    assert [r.mom_growth_pct for r in out] == [None, D("50.00"), D("-100.00"), None]
    assert [r.prev_month_revenue for r in out] == [None, D("100.00"), D("150.00"), D("0.00")]


def test_anomaly_scores(spark):
    cases = [(["90", "100", "110"], 1.00, "Normal"),
             (["90", "100", "110.01"], 1.00, "WARNING - Monitor"),
             (["100", "100", "100", "200"], 1.50, "WARNING - Monitor"),
             (["100"] * 5 + ["200"], 2.04, "ANOMALY - Investigate"),
             (["100", "100"], None, "Normal"),
             (["100"], None, "Normal")]
    for values, z, status in cases:
        rows = [{"order_id": i, "order_month": dt.date(2020, i + 1, 1), "net_revenue": D(v)}
                for i, v in enumerate(values)]
        last = analyses.revenue_anomalies(_sales(spark, rows, None)).collect()[-1]
        assert last.z_score == z and last.kpi_status == status, values


def test_lifetime_tiers_and_quartiles(spark):
    revenues = ["500000.01", "500000", "200000.01", "200000", "100000.01", "100000"]
    rows = [{"order_id": i, "customer_id": i, "net_revenue": D(v), "order_date": dt.date(2000, 2, 28)}
            for i, v in enumerate(revenues)]
    rows.append({"order_id": 99, "customer_id": 0, "net_revenue": D("0"), "order_date": dt.date(2000, 3, 1)})
    out = analyses.lifetime_value(_sales(spark, rows, None)).collect()
    assert [r.customer_tier for r in out] == ["Platinum", "Gold", "Gold", "Silver", "Silver", "Bronze"]
    assert [r.revenue_quartile for r in out] == [1, 1, 2, 2, 3, 4]
    assert out[0].customer_tenure_days == 2 and out[0].total_orders == 2


def test_top_ranking_keeps_ties(spark):
    revenues = [120, 120, 110, 100, 90, 80, 70, 60, 50, 40, 30, 20, 10]
    rows = [{"order_id": i, "product_name": f"p{i}", "manufacturer": "m", "product_type": "t",
             "net_revenue": D(v), "quantity": D(1)} for i, v in enumerate(revenues)]
    out = analyses.product_ranking(_sales(spark, rows, None)).collect()
    assert [r.revenue_rank for r in out] == [1, 1, 2, 3, 4, 5, 6, 7, 8, 9, 10]


def test_rate_means_weighted_and_unweighted(spark):
    rows = [{"order_id": 1, "product_id": 1, "promotion_tier": "Low Discount", "gross_revenue": D("100.00"),
             "discount_rate": D("0.01"), "discount_amount": D("1.00"), "net_revenue": D("99.00")},
            {"order_id": 1, "product_id": 1, "promotion_tier": "Low Discount", "gross_revenue": D("300.00"),
             "discount_rate": D("0.03"), "discount_amount": D("9.00"), "net_revenue": D("291.00")}]
    s = _sales(spark, rows, None)
    assert analyses.tier_effectiveness(s).first().discount_pct_of_revenue == D("2.50")
    assert analyses.tier_effectiveness(s).first().total_orders == 1
    assert reporting.product_performance(s).first().avg_discount_pct == D("2.00")


def test_mean_line_value(spark):
    rows = [{"order_id": 1, "customer_id": 1, "net_revenue": D("10.00")},
            {"order_id": 1, "customer_id": 1, "net_revenue": D("30.00")}]
    r = reporting.customer_kpis(_sales(spark, rows, None)).first()
    assert (r.avg_order_value, r.total_orders) == (D("20.00"), 1)


def _raw_orders(spark, rows):
    data = [(k, c, s, D("10.00"), d, None, None, 0, None, "f", dt.datetime(2020, 1, 1)) for k, c, s, d in rows]
    return spark.createDataFrame(data, schemas.RAW_ORDERS)


def _raw_lines(spark, rows):
    data = [(o, p, 1, n, D("1"), D("100.00"), D("0.05"), D("0"), None, None, None, None, None, None, None,
             None, dt.datetime(2020, 1, 1)) for o, p, n in rows]
    return spark.createDataFrame(data, schemas.RAW_LINEITEMS)


def test_enriched_and_fact_keep_different_lines(spark):
    day = dt.date(2020, 1, 5)
    orders = _raw_orders(spark, [(1, 1, "F", day), (2, 1, "P", day), (3, 1, None, day), (4, 9, "O", day),
                                 (5, 1, "F", day)])
    lines = _raw_lines(spark, [(1, 1, 1), (2, 1, 1), (3, 1, 1), (4, 1, 1), (5, 77, 1)])
    custs = spark.createDataFrame([(1, "c", None, 1, None, D("0"), "S", None, dt.datetime(2020, 1, 1))],
                                  schemas.RAW_CUSTOMERS)
    prods = spark.createDataFrame([(1, "p", "m", "b", "t", 1, None, D("1.00"), None)], schemas.RAW_PRODUCTS)
    assert enrich_sales(orders, lines, custs, prods).count() == 1
    assert star.fact_sales(orders, lines).count() == 3


def test_date_dimension_row(spark):
    orders = _raw_orders(spark, [(1, 1, "P", dt.date(2000, 2, 29)), (2, 1, "P", dt.date(2000, 2, 29)),
                                 (3, 1, "F", None)])
    rows = star.dim_date(orders).orderBy(F.col("order_date").asc_nulls_last()).collect()
    assert tuple(rows[0]) == (dt.date(2000, 2, 29), 2000, 1, 2, "Feb", 29, dt.date(2000, 2, 1),
                              dt.date(2000, 1, 1), "Q1")
    assert all(v is None for v in rows[1])


def test_order_profile_counts(spark):
    data = [(1, 1, "F", D(p) if p else None, dt.date(1995 if i < 2 else 1997, 1, 1), None, None, 0, None, "f",
             dt.datetime(2020, 1, 1)) for i, p in enumerate(["5", "0", "-1", None])]
    orders = spark.createDataFrame(data, schemas.RAW_ORDERS)
    report, dups = quality.quality_report(orders)
    r = report.first()
    assert (r.total_rows, r.price_count, r.negative_prices, r.years_of_data, r.duplicate_keys) == (4, 3, 2, 2, 1)
    assert [tuple(x) for x in dups.collect()] == [(1, 4)]
    empty, _ = quality.quality_report(spark.createDataFrame([], schemas.RAW_ORDERS))
    e = empty.first()
    assert e.total_rows == 0 and e.negative_prices is None


def test_repeated_keys_with_nulls(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,), (None,)], "o_orderkey long")
    assert sorted(quality.repeated_keys(df).collect(), key=lambda r: (r[0] is None, r[0])) == \
        [(1, 2), (None, 2)]


def test_percentiles_nearest_rank(spark):
    rows = [{"order_id": i, "market_segment": "S", "net_revenue": D(i)} for i in range(1, 201)]
    rows += [{"order_id": 1000, "market_segment": None, "net_revenue": D("5")}]
    out = {r.market_segment: r for r in products.exact_percentiles(_sales(spark, rows, None)).collect()}
    assert (out["S"].order_count, out["S"].p50, out["S"].p90, out["S"].p99) == (200, D(100), D(180), D(198))
    assert (out[None].p50, out[None].p99) == (D(5), D(5))


def test_rfm_scores_groups(spark):
    rows = [{"order_id": i, "customer_id": i, "net_revenue": D(i * 10), "order_date": dt.date(2020, 1, 1 + i)}
            for i in range(10)]
    out = {r.customer_id: r for r in customers.rfm_scores(_sales(spark, rows, None)).collect()}
    assert [out[i].m_score for i in range(10)] == [1, 1, 2, 2, 3, 3, 4, 4, 5, 5]
    assert [out[i].r_score for i in range(10)] == [1, 1, 2, 2, 3, 3, 4, 4, 5, 5]
    assert out[9].recency_days == 0


def test_order_counts_once_in_every_tier(spark):
    rows = [{"order_id": 1, "promotion_tier": "Low Discount", "net_revenue": D("10.00")},
            {"order_id": 1, "promotion_tier": "High Discount", "net_revenue": D("20.00")}]
    out = {r.promotion_tier: r.total_orders for r in analyses.tier_effectiveness(_sales(spark, rows, None)).collect()}
    assert out == {"Low Discount": 1, "High Discount": 1}


def test_ranking_merges_ids_that_performance_keeps_apart(spark):
    rows = [{"order_id": i, "product_id": i, "product_name": "same", "manufacturer": "m", "product_type": "t",
             "promotion_tier": "No Promotion", "net_revenue": D("5.00"), "quantity": D(1),
             "discount_rate": D("0")} for i in (1, 2)]
    s = _sales(spark, rows, None)
    ranked = analyses.product_ranking(s).collect()
    assert len(ranked) == 1 and ranked[0].total_revenue == D("10.00") and ranked[0].order_count == 2
    assert reporting.product_performance(s).count() == 2
