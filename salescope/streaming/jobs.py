"""Structured Streaming jobs over arriving source files.

Every job reads a folder of arriving files with a declared schema, keeps a
checkpoint under its work folder (so a stopped job resumes where it left
off), and writes its result table exactly once per micro-batch. Each function
processes everything available and returns the result table; calling it
again with the same work folder resumes from the checkpoint.

Stateful streams keep their state keyed by order, buyer, month or day; on a
cluster the RocksDB state store provider keeps that state off the heap.
Each stream has one plan, the same on every start. The one result table that
grows with the data (current status per order) is upserted by blocks of order
keys.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from salescope.functions import calendar, pricing
from salescope.operators.dedup import latest_per_key
from salescope.operators.snapshots import SnapshotTable
from salescope.plans.changes import (CUSTOMER_STATE, customer_view, initial_customer_state,
                                     merge_customer_changes)
from salescope.plans.cleaning import latest_orders, parse_uploads, UPLOAD_COLUMNS
from salescope.plans.enrichment import non_pending
from salescope.sources import schemas
from salescope.streaming.sinks import batch_label, merge_sink, upsert_sink

TOTAL = T.DecimalType(28, 2)

# Upload files arrive as text: every field, line numbers included, is a string.
UPLOAD_TEXT_SCHEMA = T.StructType([T.StructField(f.name, T.StringType())
                                   for f in schemas.ORDER_UPLOAD_ROWS.fields])


def read_stream(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet",
                files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema).format(fmt)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(path)


def run_available(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything available now, then stop (resumable from ``checkpoint``)."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _enrich_stream(lines: DataFrame, orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Stream-static enrichment under the enriched-sales rules (inner joins,
    non-pending headers, repeated rows multiply). The plan has one source and
    is the same on every start, so a stopped stream can always resume; skewed
    partitions are split by adaptive execution within each micro-batch."""
    o = non_pending(orders).select("o_orderkey", "o_custkey", "o_orderdate")
    c = customers.select("c_custkey", "c_mktsegment", "c_name")
    oc = o.join(c, F.col("o_custkey") == F.col("c_custkey"))
    p = products.select("p_partkey")
    lo = lines.join(oc, F.col("l_orderkey") == F.col("o_orderkey"))
    return (lo.join(p, F.col("l_partkey") == F.col("p_partkey"))
            .withColumn("net_revenue", pricing.net_revenue("l_extendedprice", "l_discount"))
            .withColumn("order_month", calendar.month_start("o_orderdate")))


SEGMENT_REVENUE = T.StructType([
    T.StructField("order_month", T.DateType()),
    T.StructField("market_segment", T.StringType()),
    T.StructField("total_revenue", TOTAL),
    T.StructField("line_count", T.LongType()),
])


def segment_revenue(spark: SparkSession, lines_dir: str, orders: DataFrame, customers: DataFrame,
                    products: DataFrame, work: str, files_per_batch: int | None = None) -> DataFrame:
    """Net revenue and lines per (month, segment), updated as lines arrive.

    No watermark: a late line still updates its month. State holds one row
    per (month, segment).
    """
    lines = read_stream(spark, lines_dir, schemas.RAW_LINEITEMS, files_per_batch=files_per_batch)
    agg = _enrich_stream(lines, orders, customers, products) \
        .groupBy("order_month", F.col("c_mktsegment").alias("market_segment")) \
        .agg(F.sum("net_revenue").cast(TOTAL).alias("total_revenue"),
             F.count(F.lit(1)).alias("line_count"))
    # one row per (month, segment): small at any scale, so rewritten whole
    table = SnapshotTable(spark, f"{work}/table", SEGMENT_REVENUE)
    run_available(agg.writeStream.outputMode("update")
                  .foreachBatch(upsert_sink(table, ["order_month", "market_segment"])),
                  f"{work}/checkpoint")
    return table.read()


ORDER_STATUS = T.StructType([
    T.StructField("o_orderkey", T.LongType()),
    T.StructField("events_seen", T.LongType()),
    T.StructField("current_status", T.StringType()),
    T.StructField("status_time", T.TimestampNTZType()),
    T.StructField("key_block", T.LongType()),
])
# The current-status table is partitioned by blocks of consecutive order keys;
# with ids that grow over time, a batch of events touches few blocks.
KEY_BLOCK_BITS = 20


def order_status_current(spark: SparkSession, events_dir: str, work: str,
                         files_per_batch: int | None = None) -> DataFrame:
    """Current status per order from the event stream.

    Repeated event ids are dropped by streaming deduplication; per order the
    state keeps the event count and the newest (time, id) event with a status,
    so a late event only wins when it is newer.
    """
    events = read_stream(spark, events_dir, schemas.ORDER_STATUS_EVENTS, files_per_batch=files_per_batch)
    best = F.max(F.when(F.col("new_status").isNotNull(),
                        F.struct("event_time", "event_id", "new_status")))
    agg = events.dropDuplicates(["event_id"]).groupBy("o_orderkey").agg(
        F.count(F.lit(1)).alias("events_seen"), best.alias("_best"))
    out = agg.select("o_orderkey", "events_seen", F.col("_best.new_status").alias("current_status"),
                     F.col("_best.event_time").alias("status_time"),
                     F.shiftright(F.col("o_orderkey"), KEY_BLOCK_BITS).alias("key_block"))
    table = SnapshotTable(spark, f"{work}/table", ORDER_STATUS, partition_by="key_block")
    run_available(out.writeStream.outputMode("update").foreachBatch(upsert_sink(table, ["o_orderkey"])),
                  f"{work}/checkpoint")
    return table.read().drop("key_block")


LINE_KEY = ["l_orderkey", "l_linenumber"]
LANDED_LINES = T.StructType([*schemas.RAW_LINEITEMS.fields, T.StructField("batch", T.LongType())])


def line_dedup_sink(spark: SparkSession, lines_dir: str, work: str,
                    files_per_batch: int | None = None) -> DataFrame:
    """Land streamed lines once each into a stored table.

    Copies share their (order, line number) key. Each batch adds the lines whose
    keys the table doesn't hold yet, as a partition of its own, so no keys are kept
    in streaming state and nothing is rewritten. The table's commit log shows each
    batch exactly once, so replays after a restart add nothing.
    """
    lines = read_stream(spark, lines_dir, schemas.RAW_LINEITEMS, files_per_batch=files_per_batch)
    table = SnapshotTable(spark, f"{work}/lines", LANDED_LINES, partition_by="batch")

    def write(batch: DataFrame, batch_id: int) -> None:
        label = batch_label(batch_id)
        if label in table.batches():
            return
        landed = table.read().select(*(F.col(k).alias(f"_{k}") for k in LINE_KEY))
        fresh = batch.dropDuplicates(LINE_KEY).join(landed, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in LINE_KEY], "left_anti")
        table.commit_partitions(fresh.withColumn("batch", F.lit(batch_id)), label, [str(batch_id)])

    run_available(lines.writeStream.foreachBatch(write), f"{work}/checkpoint")
    return table.read().drop("batch")


def customer_updates_merge(spark: SparkSession, updates_dir: str, customers: DataFrame, work: str,
                           files_per_batch: int | None = None) -> DataFrame:
    """Merge the buyer change stream into the stored buyer table."""
    table = SnapshotTable(spark, f"{work}/table", CUSTOMER_STATE)
    if "initial" not in table.batches():
        table.commit(initial_customer_state(customers), "initial")
    updates = read_stream(spark, updates_dir, schemas.CUSTOMER_UPDATES, files_per_batch=files_per_batch)
    run_available(updates.writeStream.foreachBatch(merge_sink(table, merge_customer_changes)),
                  f"{work}/checkpoint")
    return customer_view(table.read())


DAILY_STATUS = T.StructType([
    T.StructField("event_day", T.DateType()),
    T.StructField("new_status", T.StringType()),
    T.StructField("event_count", T.LongType()),
])


def daily_status_counts(spark: SparkSession, events_dir: str, work: str,
                        files_per_batch: int | None = None) -> DataFrame:
    """Distinct status events per (day of event, new status), late events included."""
    events = read_stream(spark, events_dir, schemas.ORDER_STATUS_EVENTS, files_per_batch=files_per_batch)
    agg = events.dropDuplicates(["event_id"]) \
        .groupBy(F.to_date("event_time").alias("event_day"), "new_status") \
        .agg(F.count(F.lit(1)).alias("event_count"))
    table = SnapshotTable(spark, f"{work}/table", DAILY_STATUS)
    run_available(agg.writeStream.outputMode("update")
                  .foreachBatch(upsert_sink(table, ["event_day", "new_status"])),
                  f"{work}/checkpoint")
    return table.read()


UPLOAD_ORDERS = T.StructType([
    T.StructField("order_key", T.LongType()),
    T.StructField("customer_key", T.LongType()),
    T.StructField("order_status", T.StringType()),
    T.StructField("total_price", schemas.MONEY),
    T.StructField("order_date", T.DateType()),
    T.StructField("priority", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
])
UPLOAD_QUARANTINE = T.StructType([T.StructField("file_name", T.StringType()),
                                  T.StructField("line_no", T.IntegerType())])


def upload_ingest(spark: SparkSession, uploads_dir: str, work: str, files_per_batch: int | None = None
                  ) -> tuple[DataFrame, DataFrame]:
    """Type uploaded order files as they arrive: (orders, quarantine).

    Files are read as JSON lines with an all-text schema. Rows without a
    readable order key go to quarantine; the rest upsert the typed order
    table, where the row with the greatest (file name, line number) wins.
    Since that holds in any order of files, a batch takes all that have arrived:
    each batch rewrites the order table, however few files it brings.
    """
    text = read_stream(spark, uploads_dir, UPLOAD_TEXT_SCHEMA, fmt="json", files_per_batch=files_per_batch)
    rows = text.withColumn("line_no", F.trim("line_no").try_cast("int"))
    orders = SnapshotTable(spark, f"{work}/orders", UPLOAD_ORDERS)
    quarantine = SnapshotTable(spark, f"{work}/quarantine", UPLOAD_QUARANTINE)

    def write(batch: DataFrame, batch_id: int) -> None:
        label = batch_label(batch_id)
        typed = parse_uploads(batch)
        if label not in quarantine.batches():
            bad = typed.where(F.col("order_key").isNull()).select("file_name", "line_no")
            quarantine.commit(quarantine.read().unionByName(bad), label)
        if label not in orders.batches():
            good = typed.where(F.col("order_key").isNotNull()).select(*UPLOAD_COLUMNS)
            merged = latest_per_key(orders.read().unionByName(good), ["order_key"], ["file_name", "line_no"])
            orders.commit(merged, label)

    run_available(rows.writeStream.foreachBatch(write), f"{work}/checkpoint")
    return orders.read(), quarantine.read()


LATE_HEADERS = T.StructType([
    T.StructField("load_day", T.DateType()),
    T.StructField("header_rows", T.LongType()),
    T.StructField("late_rows", T.LongType()),
    T.StructField("max_lag_days", T.LongType()),
])
LATE_AFTER_DAYS = 7


def late_header_monitor(spark: SparkSession, orders_dir: str, work: str,
                        files_per_batch: int | None = None) -> DataFrame:
    """Per load day: headers loaded, those more than a week late, worst lag."""
    orders = read_stream(spark, orders_dir, schemas.RAW_ORDERS, files_per_batch=files_per_batch)
    lag = F.when(F.col("o_orderdate").isNotNull(),
                 calendar.whole_days_since("o_orderdate", "o_loaded_at"))
    agg = orders.withColumn("_lag", lag).groupBy(F.to_date("o_loaded_at").alias("load_day")).agg(
        F.count(F.lit(1)).alias("header_rows"),
        F.count(F.when(F.col("_lag") > LATE_AFTER_DAYS, 1)).alias("late_rows"),
        F.max("_lag").alias("max_lag_days"))
    table = SnapshotTable(spark, f"{work}/table", LATE_HEADERS)
    run_available(agg.writeStream.outputMode("update").foreachBatch(upsert_sink(table, ["load_day"])),
                  f"{work}/checkpoint")
    return table.read()


# Weekly windows start on Mondays (the epoch, 1970-01-01, is a Thursday).
WEEK = "7 days"
WEEK_START_OFFSET = "4 days"
WEEK_LATENESS = "14 days"


def weekly_tier_revenue(spark: SparkSession, lines_dir: str, orders: DataFrame, work: str,
                        lateness: str = WEEK_LATENESS, files_per_batch: int | None = None) -> DataFrame:
    """Weekly net revenue per promotion tier by order date, each week closed
    once the watermark (latest order date seen minus ``lateness``) passes its
    end; lines for a closed week are dropped.

    The watermark advances between micro-batches: a week is written in the
    batch after the watermark passes its end, and lines older than the
    watermark are dropped from the batch after that on.

    Lines take their order date from the latest header of their order
    (non-pending only); only closed weeks are written, in append mode.
    """
    lines = read_stream(spark, lines_dir, schemas.RAW_LINEITEMS, files_per_batch=files_per_batch)
    heads = non_pending(latest_orders(orders)).select("o_orderkey", "o_orderdate")
    # midnight UTC of the order date as an instant: zone-free, unlike a cast
    priced = lines.join(heads, F.col("l_orderkey") == F.col("o_orderkey")) \
        .withColumn("event_time", F.timestamp_seconds(F.unix_date("o_orderdate") * 86400)) \
        .withColumn("net_revenue", pricing.net_revenue("l_extendedprice", "l_discount")) \
        .withColumn("promotion_tier", pricing.promotion_tier("l_discount"))
    agg = priced.withWatermark("event_time", lateness) \
        .groupBy(F.window("event_time", WEEK, WEEK, WEEK_START_OFFSET).alias("w"), "promotion_tier") \
        .agg(F.sum("net_revenue").cast(TOTAL).alias("net_revenue"), F.count(F.lit(1)).alias("line_count"))
    def day_of(ts):
        return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))

    out = agg.select(day_of(F.col("w.start")).alias("week_start"), day_of(F.col("w.end")).alias("week_end"),
                     "promotion_tier", "net_revenue", "line_count")
    sink = f"{work}/weeks"
    run_available(out.writeStream.outputMode("append").format("parquet").option("path", sink),
                  f"{work}/checkpoint")
    return spark.read.parquet(sink)


MONTHS = T.StructType([
    T.StructField("order_month", T.DateType()),
    T.StructField("monthly_revenue", TOTAL),
    T.StructField("line_count", T.LongType()),
    T.StructField("last_order_date", T.DateType()),
    T.StructField("closed", T.BooleanType()),
])
ALERTS = T.StructType([
    T.StructField("order_month", T.DateType()),
    T.StructField("monthly_revenue", TOTAL),
    T.StructField("prior_months", T.LongType()),
    T.StructField("prior_mean", T.DoubleType()),
    T.StructField("prior_stddev", T.DoubleType()),
    T.StructField("z_score", T.DoubleType()),
    T.StructField("alert_level", T.StringType()),
])
# A month closes once an order dated this many days after its end has been seen.
MONTH_LATENESS_DAYS = 31
# Alert bands on the z-score of a closed month against all months closed before it.
ALERT_Z, WARNING_Z = 2.0, 1.0
MIN_PRIOR_MONTHS = 3


def close_months(months: DataFrame, lateness_days: int = MONTH_LATENESS_DAYS) -> tuple[DataFrame, DataFrame]:
    """Close every open month whose end plus ``lateness_days`` lies before the
    latest order date seen, and score it against the months closed before it.

    Returns (updated months, new alerts). The months table holds one row per
    calendar month, so its windows are small.
    """
    clock = F.max("last_order_date").over(Window.partitionBy(F.lit(1)))
    ends = F.date_add(F.add_months("order_month", 1), lateness_days)
    marked = months.withColumn("_closing", ~F.col("closed") & (ends <= clock))
    now_closed = marked.where(F.col("closed") | F.col("_closing"))
    prior = Window.orderBy("order_month").rowsBetween(Window.unboundedPreceding, -1)
    x = F.col("monthly_revenue").cast("double")
    scored = now_closed.select(
        "order_month", "monthly_revenue", "_closing",
        F.count(x).over(prior).alias("prior_months"),
        F.avg(x).over(prior).alias("prior_mean"),
        F.stddev_samp(x).over(prior).alias("prior_stddev"))
    z = F.when((F.col("prior_months") >= MIN_PRIOR_MONTHS) & (F.col("prior_stddev") > 0),
               (x - F.col("prior_mean")) / F.col("prior_stddev"))
    level = F.when(F.abs(z) > ALERT_Z, "ALERT").when(F.abs(z) > WARNING_Z, "WARNING").otherwise("NORMAL")
    alerts = scored.where("_closing").select(
        "order_month", "monthly_revenue", "prior_months", "prior_mean", "prior_stddev",
        z.alias("z_score"), level.alias("alert_level"))
    updated = marked.select("order_month", "monthly_revenue", "line_count", "last_order_date",
                            (F.col("closed") | F.col("_closing")).alias("closed"))
    return updated, alerts


def revenue_alerts(spark: SparkSession, lines_dir: str, orders: DataFrame, customers: DataFrame,
                   products: DataFrame, work: str, files_per_batch: int | None = None) -> DataFrame:
    """Alert when a just-closed month's revenue deviates from earlier months.

    Each batch adds its lines to their months (lines for an already closed
    month are dropped), advances the clock to the latest order date seen,
    closes the months the clock has passed, and appends one alert row per
    newly closed month.
    """
    lines = read_stream(spark, lines_dir, schemas.RAW_LINEITEMS, files_per_batch=files_per_batch)
    enriched = _enrich_stream(lines, orders, customers, products) \
        .where(F.col("order_month").isNotNull())
    months = SnapshotTable(spark, f"{work}/months", MONTHS)
    alerts = SnapshotTable(spark, f"{work}/alerts", ALERTS)

    def write(batch: DataFrame, batch_id: int) -> None:
        label = batch_label(batch_id)
        if label in months.batches():
            return
        stored = months.read()
        add = batch.groupBy("order_month").agg(
            F.sum("net_revenue").alias("_rev"), F.count(F.lit(1)).alias("_n"),
            F.max("o_orderdate").alias("_last"))
        j = stored.join(add.withColumnRenamed("order_month", "_m"),
                        F.col("order_month") == F.col("_m"), "full_outer")
        open_ = F.coalesce(~F.col("closed"), F.lit(True))
        zero = F.lit(Decimal("0")).cast(TOTAL)
        merged = j.select(
            F.coalesce("order_month", "_m").alias("order_month"),
            (F.coalesce("monthly_revenue", zero)
             + F.when(open_, F.coalesce("_rev", zero)).otherwise(zero)).cast(TOTAL).alias("monthly_revenue"),
            (F.coalesce("line_count", F.lit(0))
             + F.when(open_, F.coalesce("_n", F.lit(0))).otherwise(0)).cast("bigint").alias("line_count"),
            F.greatest("last_order_date", "_last").alias("last_order_date"),
            F.coalesce("closed", F.lit(False)).alias("closed"))
        updated, fresh = close_months(merged)
        # Alerts commit first; both derive from the same stored version, so a
        # replay after a stop between the two commits recomputes the same months.
        if label not in alerts.batches():
            alerts.commit(alerts.read().unionByName(fresh), label)
        months.commit(updated, label)

    run_available(enriched.writeStream.foreachBatch(write), f"{work}/checkpoint")
    return alerts.read()
