"""Streaming jobs on small arrival files: results equal their batch
counterparts, and rerunning a stream with the same checkpoint adds nothing."""

from __future__ import annotations

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import assert_same
from helpers import data_dir
from salescope.operators.snapshots import SnapshotTable
from salescope.plans import changes, cleaning
from salescope.plans.enrichment import enrich_sales
from salescope.sources.tables import SourceTables
from salescope.streaming import jobs


def _arrive(df, ts, landing, parts=3):
    """Append ``df`` to ``landing`` as ``parts`` files, in ``ts`` order (small test tables)."""
    ranked = df.withColumn("_b", F.ntile(parts).over(Window.orderBy(ts)))
    for b in range(1, parts + 1):
        ranked.where(F.col("_b") == b).drop("_b").coalesce(1).write.mode("append").parquet(landing)


def test_segment_revenue_stream_equals_batch(spark, scratch):
    t = SourceTables(spark, data_dir("sf0.001"))
    landing = os.path.join(scratch, "landing")
    _arrive(t.lineitems, "l_loaded_at", landing)
    work = os.path.join(scratch, "work")
    out = jobs.segment_revenue(spark, landing, t.orders, t.customers, t.products, work, files_per_batch=1)
    batch = enrich_sales(t.orders, t.lineitems, t.customers, t.products) \
        .groupBy("order_month", "market_segment") \
        .agg(F.sum("net_revenue").alias("r"), F.count(F.lit(1)).alias("n"))
    assert_same(out, [tuple(r) for r in batch.collect()])
    again = jobs.segment_revenue(spark, landing, t.orders, t.customers, t.products, work, files_per_batch=1)
    assert_same(again, [tuple(r) for r in batch.collect()])


def test_customer_stream_equals_batch_upsert(spark, scratch):
    t = SourceTables(spark, data_dir("odd"))
    landing = os.path.join(scratch, "landing")
    _arrive(t.customer_updates, "received_at", landing)
    out = jobs.customer_updates_merge(spark, landing, t.customers, os.path.join(scratch, "w"), files_per_batch=1)
    batch = changes.upsert_customers(t.customers, t.customer_updates)
    assert_same(out, [tuple(r) for r in batch.collect()])


def test_status_and_daily_streams(spark, scratch):
    t = SourceTables(spark, data_dir("odd"))
    landing = os.path.join(scratch, "landing")
    _arrive(t.status_events, "received_at", landing)
    status = jobs.order_status_current(spark, landing, os.path.join(scratch, "s"), files_per_batch=1)
    ev = t.status_events.dropDuplicates(["event_id"])
    assert status.count() == ev.select("o_orderkey").distinct().count()
    assert status.agg(F.sum("events_seen")).first()[0] == ev.count()
    daily = jobs.daily_status_counts(spark, landing, os.path.join(scratch, "d"), files_per_batch=1)
    assert daily.agg(F.sum("event_count")).first()[0] == ev.count()


def test_upload_stream_equals_batch(spark, scratch):
    t = SourceTables(spark, data_dir("odd"))
    landing = os.path.join(scratch, "uploads")
    text = t.upload_rows.select(*[F.col(c).cast("string") for c in t.upload_rows.columns])
    for name in sorted(r[0] for r in t.upload_rows.select("file_name").distinct().collect()):
        text.where(F.col("file_name") == name).coalesce(1).write.mode("append") \
            .option("ignoreNullFields", "false").json(landing)
    orders, quarantine = jobs.upload_ingest(spark, landing, os.path.join(scratch, "w"))
    batch_orders, batch_q = cleaning.ingest_uploads(t.upload_rows)
    assert_same(orders, [tuple(r) for r in batch_orders.collect()])
    assert_same(quarantine, [tuple(r) for r in batch_q.collect()])


def test_uploads_that_wait_are_merged_at_once(spark, scratch):
    landing, work = os.path.join(scratch, "uploads"), os.path.join(scratch, "w")

    def upload(days):
        # orders made up for this test: order 1 is in every file, and the price is the day
        rows = [(f"day_{d:02}", str(n), ref, None, None, str(d), None, None, None) for d in days for n, ref in enumerate(("1", str(d + 10), "#N/A"), 2)]
        names = ["file_name", "line_no", "order_ref", "customer_ref", "status_text", "total_price_text", "order_date_text", "priority_text", "comment_text"]
        df = spark.createDataFrame(rows, ", ".join(f"{n} string" for n in names))
        df.withColumn("f", F.col("file_name")).repartition("f").write.mode("append").partitionBy("f").option("ignoreNullFields", "false").json(landing)
        return jobs.upload_ingest(spark, landing, work)

    upload(range(5, 12))
    orders, quarantine = upload(range(5))
    assert {r.order_key: int(r.total_price) for r in orders.collect()} == {1: 11} | {d + 10: d for d in range(12)}
    assert quarantine.count() == 12
    assert len(SnapshotTable(spark, f"{work}/orders", jobs.UPLOAD_ORDERS).batches()) == 2


def test_dedup_sink_and_late_monitor_equal_batch(spark, scratch):
    t = SourceTables(spark, data_dir("odd"))
    lines_in = os.path.join(scratch, "lines")
    _arrive(t.lineitems, "l_loaded_at", lines_in)
    sink = jobs.line_dedup_sink(spark, lines_in, os.path.join(scratch, "d"), files_per_batch=1)
    again = jobs.line_dedup_sink(spark, lines_in, os.path.join(scratch, "d"), files_per_batch=1)
    expected = [tuple(r) for r in cleaning.dedup_lines(t.lineitems).collect()]
    assert_same(sink, expected)
    assert_same(again, expected)
    heads_in = os.path.join(scratch, "heads")
    _arrive(t.orders, "o_loaded_at", heads_in)
    monitor = jobs.late_header_monitor(spark, heads_in, os.path.join(scratch, "m"), files_per_batch=1)
    pdf = t.orders.toPandas()
    pdf["load_day"] = pdf["o_loaded_at"].dt.date
    lag = (pdf["o_loaded_at"].dt.normalize() - pdf["o_orderdate"].astype("datetime64[ns]")).dt.days
    pdf["lag"] = lag.where(pdf["o_orderdate"].notna())
    expect = []
    for day, g in pdf.groupby("load_day"):
        m = g["lag"].max()
        expect.append((day, len(g), int((g["lag"] > 7).sum()), None if m != m else int(m)))
    assert_same(monitor, expect)


def test_landed_lines_are_known_from_the_table_not_from_state(spark, scratch):
    landing, work = os.path.join(scratch, "lines"), os.path.join(scratch, "w")
    for rows in ([(1, 1, "10.00"), (1, 1, "10.00"), (1, 2, "5.00")], [(1, 2, "5.00"), (2, 1, "7.00")], [(1, 1, "10.00")]):
        _write_lines(spark, rows, landing)
        landed = jobs.line_dedup_sink(spark, landing, work, files_per_batch=1)
    assert sorted((r.l_orderkey, r.l_linenumber) for r in landed.collect()) == [(1, 1), (1, 2), (2, 1)]
    assert not os.path.exists(f"{work}/checkpoint/state")


def _write_lines(spark, rows, landing):
    from decimal import Decimal
    from salescope.sources import schemas
    data = [(order, 1, 1, n, Decimal("1"), Decimal(price), Decimal("0.00"), Decimal("0"), None, None, None, None,
             None, None, None, None, None) for order, n, price in rows]
    spark.createDataFrame(data, schemas.RAW_LINEITEMS).coalesce(1).write.mode("append").parquet(landing)


def test_weekly_windows_drop_lines_after_their_week_closed(spark, scratch):
    import datetime as dt
    from decimal import Decimal
    from salescope.sources import schemas
    # orders 1-3 in consecutive weeks of 2024 (Mondays 1, 8 and 15 January), 4 much later
    days = {1: dt.date(2024, 1, 2), 2: dt.date(2024, 1, 9), 3: dt.date(2024, 1, 16), 4: dt.date(2024, 3, 5)}
    orders = spark.createDataFrame(
        [(k, 1, "F", Decimal("1.00"), d, None, None, 0, None, "f", dt.datetime(2024, 4, 1)) for k, d in days.items()],
        schemas.RAW_ORDERS)
    landing = os.path.join(scratch, "lines")
    _write_lines(spark, [(1, 1, "10.00"), (2, 1, "20.00")], landing)   # batch 1
    _write_lines(spark, [(4, 1, "40.00")], landing)                    # batch 2 moves the clock to March
    _write_lines(spark, [(4, 2, "1.00")], landing)                     # batch 3 closes the January weeks
    _write_lines(spark, [(1, 2, "5.00"), (3, 1, "30.00")], landing)    # batch 4: too late, dropped
    weeks = {(r.week_start, r.promotion_tier): r for r in
             jobs.weekly_tier_revenue(spark, landing, orders, os.path.join(scratch, "w"), lateness="14 days",
                                      files_per_batch=1).collect()}
    assert weeks[(dt.date(2024, 1, 1), "No Promotion")].net_revenue == Decimal("10.00")
    assert weeks[(dt.date(2024, 1, 8), "No Promotion")].net_revenue == Decimal("20.00")
    assert (dt.date(2024, 1, 15), "No Promotion") not in weeks   # its only line came too late
    assert (dt.date(2024, 3, 4), "No Promotion") not in weeks    # still open when the stream ends


def test_closed_months_score_against_earlier_months(spark):
    import datetime as dt
    from decimal import Decimal
    import numpy as np
    revenues = [100, 110, 90, 105, 300, 100]
    rows = [(dt.date(2024, i + 1, 1), Decimal(v), 1, dt.date(2024, i + 1, 20), False) for i, v in enumerate(revenues)]
    months = spark.createDataFrame(rows, jobs.MONTHS)
    updated, alerts = jobs.close_months(months, lateness_days=31)
    closed = {r.order_month: r.closed for r in updated.collect()}
    # the clock is 2024-06-20: months ending at least 31 days earlier are closed
    assert [closed[dt.date(2024, m, 1)] for m in range(1, 7)] == [True, True, True, True, False, False]
    got = {r.order_month: r for r in alerts.collect()}
    assert set(got) == {dt.date(2024, m, 1) for m in range(1, 5)}
    apr = got[dt.date(2024, 4, 1)]
    prior = np.array(revenues[:3], float)
    assert apr.prior_months == 3
    assert abs(apr.z_score - (105 - prior.mean()) / prior.std(ddof=1)) < 1e-9
    assert got[dt.date(2024, 1, 1)].z_score is None and got[dt.date(2024, 1, 1)].alert_level == "NORMAL"
    later = spark.createDataFrame([(dt.date(2024, 5, 1), Decimal(300), 1, dt.date(2024, 7, 10), False)]
                                  + [(r.order_month, Decimal(v), 1, r.order_month, True)
                                     for r, v in zip(sorted(got.values(), key=lambda r: r.order_month), revenues)],
                                  jobs.MONTHS)
    _, may = jobs.close_months(later, lateness_days=31)
    row = may.first()
    assert row.order_month == dt.date(2024, 5, 1) and row.alert_level == "ALERT"


def test_segment_revenue_resumes_after_a_tiny_first_file(spark, sf0001, scratch):
    from salescope.plans.enrichment import load_sales
    from salescope.streaming.jobs import segment_revenue
    t = SourceTables(spark, sf0001)
    lines = t.lineitems.withColumn("_first", F.xxhash64("l_orderkey", "l_linenumber") % 1000 == 0)
    for first in (True, False):
        lines.where(F.col("_first") == first).drop("_first").coalesce(1).write.mode("append").parquet(f"{scratch}/lines")
        table = segment_revenue(spark, f"{scratch}/lines", t.orders, t.customers, t.products, f"{scratch}/work")
    batch = load_sales(spark, sf0001).agg(F.sum("net_revenue"), F.count(F.lit(1))).first()
    assert tuple(table.agg(F.sum("total_revenue"), F.sum("line_count")).first()) == tuple(batch)
