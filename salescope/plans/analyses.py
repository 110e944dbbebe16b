"""The five business analyses over the enriched sales table.

Each analysis is a pure ``DataFrame -> DataFrame`` function over the
enriched lines, plus a job of the same name that builds those lines from a
data location. Aggregations are partial (map-side) first, so a segment or
buyer holding a large share of rows never lands whole in one task; windows
only ever run over already-aggregated, calendar-bounded tables, and global
rankings use the distributed operators in ``salescope.operators.ranking``.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescope.functions.decimals import exact_mean, round_pct
from salescope.operators.ranking import with_tile
from salescope.plans.enrichment import enrich_sales, load_sales
from salescope.sources.tables import SourceTables

TOTAL = T.DecimalType(28, 2)
PCT = T.DecimalType(38, 2)
MEAN = T.DecimalType(18, 2)


def previous_value_growth(df: DataFrame, partition: list[str], order_col: str, value: str,
                          prev: str, growth: str) -> DataFrame:
    """Previous row's ``value`` within ``partition`` (ascending ``order_col``,
    null last) and the percentage change from it, rounded exactly; null after
    a null or zero previous value."""
    w = Window.partitionBy(*partition).orderBy(F.col(order_col).asc_nulls_last())
    return (df.withColumn(prev, F.lag(value).over(w))
              .withColumn(growth, round_pct(F.col(value) - F.col(prev), F.col(prev))))


def monthly_segment_revenue(sales: DataFrame) -> DataFrame:
    return sales.groupBy("order_month", "market_segment") \
                .agg(F.sum("net_revenue").cast(TOTAL).alias("total_revenue"))


def month_over_month_growth(sales: DataFrame) -> DataFrame:
    """Net revenue per segment and month against the segment's previous month
    with sales (not the calendar month before)."""
    monthly = monthly_segment_revenue(sales)
    out = previous_value_growth(monthly, ["market_segment"], "order_month", "total_revenue",
                                "prev_month_revenue", "mom_growth_pct")
    return out.select("order_month", "market_segment", "total_revenue",
                      F.col("prev_month_revenue").cast(TOTAL),
                      F.col("mom_growth_pct").cast(PCT)) \
              .orderBy(F.col("market_segment").asc_nulls_last(), F.col("order_month").asc_nulls_last())


def tier_effectiveness(sales: DataFrame) -> DataFrame:
    """Orders, mean quantity, gross, discount and net revenue per promotion tier,
    and discount as a revenue-weighted share of gross."""
    agg = sales.groupBy("promotion_tier").agg(
        F.countDistinct("order_id").alias("total_orders"),
        exact_mean("quantity").cast(MEAN).alias("avg_quantity"),
        F.sum("gross_revenue").cast(TOTAL).alias("total_gross_revenue"),
        F.sum("discount_amount").cast(TOTAL).alias("total_discount_given"),
        F.sum("net_revenue").cast(TOTAL).alias("total_net_revenue"),
    )
    return agg.withColumn("discount_pct_of_revenue",
                          round_pct("total_discount_given", "total_gross_revenue").cast(PCT)) \
              .orderBy(F.col("total_net_revenue").desc_nulls_last())


def product_ranking(sales: DataFrame, n: int = 10) -> DataFrame:
    """Products grouped by (name, manufacturer, type), dense-ranked by net revenue;
    ranks 1..n are kept, so ties may return more than n rows.

    The rank filter is planned as a partial group limit before the single
    ranking partition, so only each task's top ranks are shuffled. Almost every
    line is its order's only one of a product, so orders are counted by their
    first line in sort order; a distinct count would keep a table of all lines in memory.
    """
    keys = ["product_name", "manufacturer", "product_type"]
    lines = sales.select(*keys, "order_id", "net_revenue", "quantity").repartition(*keys, "order_id")
    nth = F.row_number().over(Window.partitionBy(*keys, "order_id").orderBy("order_id"))
    agg = lines.withColumn("nth_of_order", nth).groupBy(*keys).agg(
        F.sum("net_revenue").cast(TOTAL).alias("total_revenue"),
        F.sum("quantity").cast(T.DecimalType(22, 2)).alias("total_units"),
        F.count(F.when(F.col("nth_of_order") == 1, F.col("order_id"))).alias("order_count"),
    )
    w = Window.orderBy(F.col("total_revenue").desc_nulls_last())
    return agg.withColumn("revenue_rank", F.dense_rank().over(w).cast("int")) \
              .where(F.col("revenue_rank") <= n) \
              .orderBy("revenue_rank", *keys)


# Value tiers by lifetime net revenue, on strict thresholds (highest first).
TIER_THRESHOLDS = ((Decimal("500000"), "Platinum"), (Decimal("200000"), "Gold"),
                   (Decimal("100000"), "Silver"))
BASE_TIER = "Bronze"


def value_tier(revenue, thresholds=TIER_THRESHOLDS, base: str = BASE_TIER):
    r = F.col(revenue) if isinstance(revenue, str) else revenue
    expr = None
    for bound, label in thresholds:
        expr = F.when(r > F.lit(bound), label) if expr is None else expr.when(r > F.lit(bound), label)
    return expr.otherwise(base)


def lifetime_value(sales: DataFrame, tiles: int = 4) -> DataFrame:
    """Per buyer: lifetime revenue, orders, first and last order, tenure, value
    tier and revenue quartile (1 = highest revenue, ties by buyer id)."""
    keys = ["customer_id", "customer_name", "market_segment"]
    agg = sales.groupBy(*keys).agg(
        F.sum("net_revenue").cast(TOTAL).alias("lifetime_revenue"),
        F.countDistinct("order_id").alias("total_orders"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
    )
    agg = agg.withColumn("customer_tenure_days",
                         F.datediff("last_order", "first_order").cast("int")) \
             .withColumn("customer_tier", value_tier("lifetime_revenue"))
    order = [F.col("lifetime_revenue").desc_nulls_last(), F.col("customer_id").asc_nulls_last(),
             F.col("customer_name").asc_nulls_last(), F.col("market_segment").asc_nulls_last()]
    tiled = with_tile(agg, order, tiles, "revenue_quartile")
    return tiled.select(*keys, "lifetime_revenue", "total_orders", "first_order", "last_order",
                        "customer_tenure_days", "customer_tier", "revenue_quartile") \
                .orderBy(*order)


# Z-score bands of the anomaly monitor: above 2 deviations is an anomaly,
# above 1 a warning, everything else (undefined z included) normal.
ANOMALY = (2.0, "ANOMALY - Investigate")
WARNING = (1.0, "WARNING - Monitor")
NORMAL = "Normal"


def revenue_anomalies(sales: DataFrame, warn: float = WARNING[0], alert: float = ANOMALY[0]) -> DataFrame:
    """Z-score of each month's net revenue against the mean and sample standard
    deviation of all months; classified on the unrounded score.

    The window runs over the monthly table, whose size is bounded by the
    calendar, not by the data volume.
    """
    monthly = sales.groupBy("order_month").agg(F.sum("net_revenue").cast(TOTAL).alias("monthly_revenue"))
    everything = Window.partitionBy(F.lit(1))
    x = F.col("monthly_revenue").cast("double")
    scored = (monthly
              .withColumn("avg_revenue", F.avg("monthly_revenue").over(everything).cast("double"))
              .withColumn("_sd", F.stddev_samp(x).over(everything))
              .withColumn("_z", F.when(F.col("_sd") != 0, (x - F.col("avg_revenue")) / F.col("_sd"))))
    z = F.col("_z")
    status = (F.when(F.abs(z) > alert, ANOMALY[1])
               .when(F.abs(z) > warn, WARNING[1])
               .otherwise(NORMAL))
    return scored.select("order_month", "monthly_revenue", "avg_revenue",
                         F.round(z, 2).alias("z_score"), status.alias("kpi_status")) \
                 .orderBy(F.col("order_month").asc_nulls_last())


def with_supply_cost(sales: DataFrame, costs: DataFrame) -> DataFrame:
    """``sales``, which also has ``l_suppkey``, with line_cost: what its supplier charges for it, null if unknown."""
    unit = costs.dropDuplicates(["p_partkey", "s_suppkey"])
    j = sales.join(unit, (F.col("product_id") == F.col("p_partkey")) & (F.col("l_suppkey") == F.col("s_suppkey")), "left")
    return j.select(*sales.columns, F.round(F.col("quantity") * F.col("supply_cost"), 2).alias("line_cost"))


def tier_margin(sales: DataFrame, costs: DataFrame) -> DataFrame:
    """Net revenue less supply cost per promotion tier.

    ``sales`` also has ``l_suppkey``; ``costs`` has the cost of a unit per product
    and supplier. Lines without a cost or revenue are only counted.
    """
    cost = F.col("line_cost")
    costed = cost.isNotNull() & F.col("net_revenue").isNotNull()
    agg = with_supply_cost(sales, costs).groupBy("promotion_tier").agg(
        F.count(F.when(costed, 1)).alias("costed_lines"), F.count(F.when(~costed, 1)).alias("uncosted_lines"),
        F.sum(F.when(costed, F.col("net_revenue"))).cast(TOTAL).alias("total_net_revenue"),
        F.sum(F.when(costed, cost)).cast(TOTAL).alias("total_supply_cost"))
    margin = (F.col("total_net_revenue") - F.col("total_supply_cost")).cast(T.DecimalType(29, 2))
    return agg.withColumn("gross_margin", margin) \
              .withColumn("margin_pct", round_pct("gross_margin", "total_net_revenue").cast(PCT))


# Jobs over a data location.

def promotion_margin_by_tier(spark: SparkSession, root: str) -> DataFrame:
    """Gross margin per promotion tier, to see whether deep discounts still earn money."""
    t = SourceTables(spark, root)
    sales = enrich_sales(t.orders, t.lineitems, t.customers, t.products, extra_line_columns=("l_suppkey",))
    return tier_margin(sales, t.read("supply_costs"))


def mom_revenue_growth(spark: SparkSession, root: str) -> DataFrame:
    """Month-over-month net revenue growth per market segment."""
    return month_over_month_growth(load_sales(spark, root))


def promotion_effectiveness(spark: SparkSession, root: str) -> DataFrame:
    """Promotion tiers compared on orders, quantity, revenue and discount share."""
    return tier_effectiveness(load_sales(spark, root))


def top_product_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Top ten revenue ranks of products grouped by name, manufacturer and type."""
    return product_ranking(load_sales(spark, root))


def customer_lifetime_value(spark: SparkSession, root: str) -> DataFrame:
    """Per-buyer lifetime value with tier and revenue quartile."""
    return lifetime_value(load_sales(spark, root))


def monthly_revenue_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Months whose revenue deviates from the all-month mean by 1 or 2 deviations."""
    return revenue_anomalies(load_sales(spark, root))
