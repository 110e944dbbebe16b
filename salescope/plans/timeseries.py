"""Revenue over time and across dimensions: rollups, pivots, rolling and
year-over-year windows, shares, a gap-free daily calendar, channel mix,
order sizes, nations, delivery performance, discount intensity, order
fulfilment time and late-data restatement.

Windows here run over per-month (or per-day) aggregates, whose size is set by
the calendar and the number of segments, not by the line volume.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescope.functions import pricing
from salescope.functions.decimals import round_pct
from salescope.plans.cleaning import latest_orders
from salescope.plans.enrichment import enrich_sales, load_sales
from salescope.sources.tables import SourceTables

TOTAL = T.DecimalType(28, 2)
PCT = T.DecimalType(38, 2)


def segment_months(sales: DataFrame) -> DataFrame:
    return sales.where(F.col("order_month").isNotNull()) \
                .groupBy("market_segment", "order_month") \
                .agg(F.sum("net_revenue").cast(TOTAL).alias("total_revenue"))


def rollup_cube(sales: DataFrame) -> DataFrame:
    """Revenue and distinct orders over year > segment > tier with subtotals.

    ``level`` counts the rolled-up columns (0 = full detail, 3 = grand total),
    which tells a rolled-up null from a null data value.
    """
    agg = sales.rollup("order_year", "market_segment", "promotion_tier").agg(
        F.sum("net_revenue").cast(TOTAL).alias("total_revenue"),
        F.countDistinct("order_id").alias("order_count"),
        F.grouping_id().alias("_gid"))
    level = (F.col("_gid").bitwiseAND(1) + F.shiftright(F.col("_gid"), 1).bitwiseAND(1)
             + F.shiftright(F.col("_gid"), 2).bitwiseAND(1)).cast("int")
    return agg.select("order_year", "market_segment", "promotion_tier", level.alias("level"),
                      "total_revenue", "order_count")


# Output column of each promotion tier in the segment-by-tier matrix.
TIER_COLUMNS = ((pricing.NO_PROMOTION, "no_promotion"), (pricing.LOW_DISCOUNT, "low_discount"),
                (pricing.MEDIUM_DISCOUNT, "medium_discount"), (pricing.HIGH_DISCOUNT, "high_discount"))


def tier_pivot(sales: DataFrame) -> DataFrame:
    """Net revenue per segment with one column per promotion tier."""
    cells = [F.sum(F.when(F.col("promotion_tier") == tier, F.col("net_revenue"))).cast(TOTAL).alias(name)
             for tier, name in TIER_COLUMNS]
    return sales.groupBy("market_segment").agg(
        *cells, F.sum("net_revenue").cast(TOTAL).alias("total_revenue"))


def rolling_three_months(sales: DataFrame, months: int = 3) -> DataFrame:
    """Each segment's monthly revenue with a trailing calendar-month total."""
    per = segment_months(sales).withColumn(
        "_m", F.year("order_month") * 12 + F.month("order_month"))
    w = Window.partitionBy("market_segment").orderBy("_m").rangeBetween(-(months - 1), 0)
    return per.select("market_segment", "order_month", "total_revenue",
                      F.sum("total_revenue").over(w).cast(TOTAL).alias("rolling_3m_revenue"))


def year_over_year(sales: DataFrame) -> DataFrame:
    """Monthly revenue per segment against the same month a year earlier."""
    cur = segment_months(sales)
    prev = cur.select(F.col("market_segment").alias("_s"), F.col("order_month").alias("_m"),
                      F.col("total_revenue").alias("last_year_revenue"))
    cond = cur.market_segment.eqNullSafe(prev._s) & (prev._m == F.add_months(cur.order_month, -12))
    j = cur.join(prev, cond, "left")
    return j.select("market_segment", "order_month", "total_revenue", "last_year_revenue",
                    round_pct(F.col("total_revenue") - F.col("last_year_revenue"),
                              F.col("last_year_revenue")).cast(PCT).alias("yoy_growth_pct"))


def segment_share(sales: DataFrame) -> DataFrame:
    """Each segment's share of a month's revenue."""
    per = sales.where(F.col("order_month").isNotNull()) \
               .groupBy("order_month", "market_segment") \
               .agg(F.sum("net_revenue").cast(TOTAL).alias("total_revenue"))
    month = Window.partitionBy("order_month")
    return per.select("order_month", "market_segment", "total_revenue",
                      round_pct(F.col("total_revenue"), F.sum("total_revenue").over(month))
                      .cast(PCT).alias("share_pct"))


def daily_calendar(sales: DataFrame) -> DataFrame:
    """Daily revenue, lines and orders for every day of the sales period.

    The calendar is generated from one row (first and last day) and is as
    long as the period in days; days without sales read zero.
    """
    dated = sales.where(F.col("order_date").isNotNull())
    daily = dated.groupBy(F.col("order_date").alias("day")).agg(
        F.sum("net_revenue").cast(TOTAL).alias("_rev"),
        F.count(F.lit(1)).alias("_lines"),
        F.countDistinct("order_id").alias("_orders"))
    bounds = dated.agg(F.min("order_date").alias("_a"), F.max("order_date").alias("_b"))
    days = bounds.select(F.explode(F.sequence("_a", "_b", F.expr("INTERVAL 1 DAY"))).alias("day"))
    j = days.join(daily, "day", "left")
    return j.select("day",
                    F.coalesce("_rev", F.lit(0).cast(TOTAL)).cast(TOTAL).alias("total_revenue"),
                    F.coalesce("_lines", F.lit(0)).cast("bigint").alias("line_count"),
                    F.coalesce("_orders", F.lit(0)).cast("bigint").alias("order_count"))


def channel_mix(sales: DataFrame) -> DataFrame:
    """Revenue and lines per fulfilment channel and year, with share of the year."""
    per = sales.where(F.col("order_year").isNotNull()).groupBy("order_year", "ship_mode").agg(
        F.sum("net_revenue").cast(TOTAL).alias("total_revenue"),
        F.count(F.lit(1)).alias("line_count"))
    year = Window.partitionBy("order_year")
    return per.select("order_year", "ship_mode", "total_revenue", "line_count",
                      round_pct(F.col("total_revenue"), F.sum("total_revenue").over(year))
                      .cast(PCT).alias("share_pct"))


def order_sizes(sales: DataFrame) -> DataFrame:
    """How many orders have each number of enriched lines, and their revenue."""
    per = sales.groupBy("order_id").agg(F.count(F.lit(1)).alias("lines_per_order"),
                                        F.sum("net_revenue").alias("_rev"))
    return per.groupBy("lines_per_order").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("_rev").cast(TOTAL).alias("total_revenue"))


def nation_revenue(sales: DataFrame) -> DataFrame:
    """Revenue, buyers and orders per buyer nation."""
    return sales.groupBy("nation_id").agg(
        F.sum("net_revenue").cast(TOTAL).alias("total_revenue"),
        F.countDistinct("customer_id").alias("customer_count"),
        F.countDistinct("order_id").alias("order_count"))


def delivery_performance(lineitems: DataFrame, orders: DataFrame) -> DataFrame:
    """Per fulfilment channel and order year: lines, mean days from order to
    shipment and from shipment to receipt, and the share of lines received
    after their committed date (lines of the latest header of each order)."""
    heads = latest_orders(orders).select("o_orderkey", "o_orderdate")
    j = lineitems.join(heads, F.col("l_orderkey") == F.col("o_orderkey"))
    dated = j.where(F.col("o_orderdate").isNotNull())
    ship = F.datediff("l_shipdate", "o_orderdate")
    transit = F.datediff("l_receiptdate", "l_shipdate")
    late = F.col("l_receiptdate") > F.col("l_commitdate")
    agg = dated.groupBy(F.year("o_orderdate").alias("order_year"), F.col("l_shipmode").alias("ship_mode")).agg(
        F.count(F.lit(1)).alias("line_count"),
        F.avg(ship).alias("mean_days_to_ship"),
        F.avg(transit).alias("mean_days_in_transit"),
        F.count(F.when(late, 1)).alias("_late"),
        F.count(F.when(late.isNotNull(), 1)).alias("_known"))
    return agg.select("order_year", "ship_mode", "line_count", "mean_days_to_ship", "mean_days_in_transit",
                      round_pct("_late", "_known").cast(PCT).alias("late_receipt_pct"))


def discount_intensity(sales: DataFrame) -> DataFrame:
    """Per month and segment: gross and discount totals, the discount's share
    of gross revenue and the share of promoted lines (discount above 0)."""
    per = sales.where(F.col("order_month").isNotNull()).groupBy("order_month", "market_segment").agg(
        F.sum("gross_revenue").cast(TOTAL).alias("gross_total"),
        F.sum("discount_amount").cast(TOTAL).alias("discount_total"),
        F.count(F.when(F.col("discount_rate") > 0, 1)).alias("_promoted"),
        F.count(F.lit(1)).alias("line_count"))
    return per.select("order_month", "market_segment", "line_count", "gross_total", "discount_total",
                      round_pct("discount_total", "gross_total").cast(PCT).alias("discount_pct"),
                      round_pct("_promoted", "line_count").cast(PCT).alias("promoted_line_pct"))


# Status codes of an open and a fulfilled order (compared trimmed, upper case).
OPEN_STATUS, FULFILLED_STATUS = "O", "F"


def fulfilment_time(events: DataFrame) -> DataFrame:
    """Per month of an order's first open event: orders opened, orders later
    fulfilled, the fulfilment rate and the mean and longest days from first
    open to the first fulfilled event after it (earlier ones do not count).

    Only the earliest events matter, so repeated ones change nothing.
    """
    status = F.upper(F.trim("new_status"))
    first_open = events.where(status == OPEN_STATUS).groupBy("o_orderkey").agg(F.min("event_time").alias("_open"))
    first_done = events.where(status == FULFILLED_STATUS).join(first_open, "o_orderkey") \
        .where(F.col("event_time") > F.col("_open")).groupBy("o_orderkey").agg(F.min("event_time").alias("_done"))
    opened = first_open.join(first_done, "o_orderkey", "left")
    done = F.col("_done").isNotNull()
    # on time-zone-free timestamps the difference needs no zone (no DST hour)
    days = F.timestamp_diff("MICROSECOND", F.col("_open"), F.col("_done")) / F.lit(86_400_000_000)
    agg = opened.groupBy(F.trunc(F.col("_open").cast("date"), "month").alias("open_month")).agg(
        F.count(F.lit(1)).alias("orders_opened"),
        F.count(F.when(done, 1)).alias("orders_fulfilled"),
        F.avg(F.when(done, days)).alias("mean_days_to_fulfil"),
        F.max(F.when(done, days)).alias("max_days_to_fulfil"))
    return agg.select("open_month", "orders_opened", "orders_fulfilled",
                      round_pct("orders_fulfilled", "orders_opened").cast(PCT).alias("fulfilled_pct"),
                      "mean_days_to_fulfil", "max_days_to_fulfil")


# Reporting cutoff of the restatement report.
RESTATEMENT_CUTOFF = dt.datetime(2025, 1, 1)


def restatement(orders: DataFrame, lineitems: DataFrame, customers: DataFrame,
                products: DataFrame, cutoff: dt.datetime = RESTATEMENT_CUTOFF) -> DataFrame:
    """Monthly revenue now against revenue from rows loaded before ``cutoff``.

    Filtering both inputs on load time before an inner join equals filtering
    the joined lines on both load times, so one join serves both figures.
    """
    sales = enrich_sales(orders, lineitems, customers, products,
                         extra_line_columns=("l_loaded_at",), extra_order_columns=("o_loaded_at",))
    t = F.lit(cutoff).cast("timestamp_ntz")
    early = (F.col("o_loaded_at") < t) & (F.col("l_loaded_at") < t)
    zero = F.lit(0).cast(TOTAL)
    per = sales.where(F.col("order_month").isNotNull()).groupBy("order_month").agg(
        F.coalesce(F.sum(F.when(early, F.col("net_revenue"))), zero).cast(TOTAL).alias("revenue_at_cutoff"),
        F.coalesce(F.sum("net_revenue"), zero).cast(TOTAL).alias("revenue_now"))
    return per.select("order_month", "revenue_at_cutoff", "revenue_now",
                      (F.col("revenue_now") - F.col("revenue_at_cutoff"))
                      .cast(T.DecimalType(29, 2)).alias("restated_amount"))


# Jobs over a data location.

def revenue_rollup_cube(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and orders rolled up over year, segment and tier."""
    return rollup_cube(load_sales(spark, root))


def tier_segment_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Segment-by-tier revenue matrix."""
    return tier_pivot(load_sales(spark, root))


def rolling_three_month_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Trailing three-calendar-month revenue per segment."""
    return rolling_three_months(load_sales(spark, root))


def year_over_year_growth(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue against the same month a year earlier, per segment."""
    return year_over_year(load_sales(spark, root))


def segment_revenue_share(spark: SparkSession, root: str) -> DataFrame:
    """Segment shares of monthly revenue."""
    return segment_share(load_sales(spark, root))


def daily_revenue_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Gap-free daily revenue series."""
    return daily_calendar(load_sales(spark, root))


def channel_revenue_mix(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per fulfilment channel and year."""
    return channel_mix(load_sales(spark, root))


def order_size_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Orders and revenue by number of lines per order."""
    return order_sizes(load_sales(spark, root))


def revenue_by_nation(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, buyers and orders per nation."""
    return nation_revenue(load_sales(spark, root))


def channel_delivery_performance(spark: SparkSession, root: str) -> DataFrame:
    """Lead times and late receipts per fulfilment channel and year."""
    t = SourceTables(spark, root)
    return delivery_performance(t.lineitems, t.orders)


def segment_discount_intensity(spark: SparkSession, root: str) -> DataFrame:
    """Monthly discount share of gross revenue and promoted-line share per segment."""
    return discount_intensity(load_sales(spark, root))


def order_fulfilment_time(spark: SparkSession, root: str) -> DataFrame:
    """Orders opened per month and how long they took to be fulfilled."""
    return fulfilment_time(SourceTables(spark, root).status_events)


def late_data_restatement(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue changed by rows loaded after the reporting cutoff."""
    t = SourceTables(spark, root)
    return restatement(t.orders, t.lineitems, t.customers, t.products)
