"""Invariants across jobs: revenue totals agree, and results do not depend on
the number of shuffle partitions or on the session time zone."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from helpers import data_dir
from salescope.plans import analyses, customers, products, quality, reporting, star
from salescope.plans.enrichment import load_sales
from salescope.streaming import jobs
from salescope.sources.tables import SourceTables


def _total(df, col):
    return df.agg(F.sum(col)).first()[0]


def test_revenue_totals_agree(spark):
    root = data_dir("odd")
    sales = load_sales(spark, root)
    total = _total(sales, "net_revenue")
    assert _total(analyses.month_over_month_growth(sales), "total_revenue") == total
    assert _total(analyses.tier_effectiveness(sales), "total_net_revenue") == total
    assert _total(analyses.lifetime_value(sales), "lifetime_revenue") == total
    assert _total(analyses.revenue_anomalies(sales), "monthly_revenue") == total
    assert _total(reporting.revenue_monthly(sales), "total_revenue") == total
    assert _total(reporting.product_performance(sales), "total_revenue") == total
    assert _total(reporting.customer_kpis(sales), "lifetime_revenue") == total
    st = star.load_star(spark, root)
    assert reporting.headline(st).first().total_net_revenue == _total(st, "net_revenue")


def test_quartile_sizes_differ_by_at_most_one(spark):
    sizes = [r["count"] for r in analyses.lifetime_value(load_sales(spark, data_dir("odd")))
             .groupBy("revenue_quartile").count().collect()]
    assert len(sizes) == 4 and max(sizes) - min(sizes) <= 1


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is None, str(v)) for v in r))


def test_results_do_not_depend_on_partition_count(spark):
    root = data_dir("odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        outs = []
        for n in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            sales = load_sales(spark, root)
            outs.append((_rows(products.exact_percentiles(sales)), _rows(customers.rfm_scores(sales)),
                         _rows(products.pareto_share(sales))))
        assert outs[0] == outs[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_results_do_not_depend_on_session_time_zone(spark, scratch):
    root = data_dir("sf0.001")
    t = SourceTables(spark, root)
    landing = os.path.join(scratch, "lines")
    t.lineitems.coalesce(1).write.parquet(landing)
    before = spark.conf.get("spark.sql.session.timeZone")
    outs = []
    try:
        for zone in ("UTC", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            weeks = jobs.weekly_tier_revenue(spark, landing, t.orders, os.path.join(scratch, zone.replace("/", "_")))
            outs.append((_rows(quality.late_arrivals(t.orders)), _rows(weeks)))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert outs[0] == outs[1]
    assert all(r[0].weekday() == 0 for r in outs[0][1])


def test_fulfilment_days_ignore_daylight_saving(spark):
    import datetime as dt
    from salescope.plans import timeseries
    from salescope.sources import schemas
    # a made-up order opened before and fulfilled after a DST change in the US
    rows = [(1, 7, "O", dt.datetime(2024, 3, 9, 12), dt.datetime(2024, 3, 9, 12), "s"),
            (2, 7, "f ", dt.datetime(2024, 3, 11, 12), dt.datetime(2024, 3, 11, 12), "s")]
    events = spark.createDataFrame(rows, schemas.ORDER_STATUS_EVENTS)
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        row = timeseries.fulfilment_time(events).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert row.mean_days_to_fulfil == 2.0 and row.orders_fulfilled == 1
