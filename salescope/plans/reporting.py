"""Aggregate reporting views over the enriched sales table, and the dashboard
measures over the star model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescope.functions.calendar import month_start
from salescope.functions.decimals import exact_mean
from salescope.plans.analyses import MEAN, TOTAL, previous_value_growth
from salescope.plans.enrichment import load_sales
from salescope.plans.star import dim_customer, dim_product, fact_sales, known_buyer_sales
from salescope.sources.tables import SourceTables

PCT = T.DecimalType(38, 2)
UNITS = T.DecimalType(22, 2)


def revenue_monthly(sales: DataFrame) -> DataFrame:
    """Revenue, discount, distinct orders and units per month, year, segment and tier."""
    return sales.groupBy("order_month", "order_year", "market_segment", "promotion_tier").agg(
        F.sum("net_revenue").cast(TOTAL).alias("total_revenue"),
        F.sum("discount_amount").cast(TOTAL).alias("total_discount"),
        F.countDistinct("order_id").alias("order_count"),
        F.sum("quantity").cast(UNITS).alias("total_units"),
    )


PRODUCT = ("product_id", "product_name", "manufacturer", "product_type")


def product_performance(sales: DataFrame, product: tuple[str, ...] = PRODUCT) -> DataFrame:
    """Revenue, units and the unweighted mean discount rate (%) per product and tier."""
    return sales.groupBy(*product, "promotion_tier").agg(
        F.sum("net_revenue").cast(TOTAL).alias("total_revenue"),
        F.sum("quantity").cast(UNITS).alias("total_units"),
        exact_mean("discount_rate", times=100).cast(MEAN).alias("avg_discount_pct"),
    )


def customer_kpis(sales: DataFrame) -> DataFrame:
    """Per buyer: revenue, distinct orders, mean revenue per line, last order date."""
    return sales.groupBy("customer_id", "customer_name", "market_segment").agg(
        F.sum("net_revenue").cast(TOTAL).alias("lifetime_revenue"),
        F.countDistinct("order_id").alias("total_orders"),
        exact_mean("net_revenue").cast(MEAN).alias("avg_order_value"),
        F.max("order_date").alias("last_order_date"),
    )


def headline_measures():
    """Total net revenue, distinct orders and mean discount rate (%)."""
    return [
        F.sum("net_revenue").cast(TOTAL).alias("total_net_revenue"),
        F.countDistinct("order_id").alias("total_orders"),
        exact_mean("discount_rate", times=100).cast(MEAN).alias("avg_discount_pct"),
    ]


def headline(star: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    return star.groupBy(*by).agg(*headline_measures())


def segment_trend(star: DataFrame) -> DataFrame:
    monthly = star.groupBy(F.col("month_start").alias("order_month"), "market_segment") \
                  .agg(F.sum("net_revenue").cast(TOTAL).alias("total_revenue"))
    out = previous_value_growth(monthly, ["market_segment"], "order_month", "total_revenue",
                                "prev_month_revenue", "mom_growth_pct")
    return out.select("order_month", "market_segment", "total_revenue",
                      F.col("prev_month_revenue").cast(TOTAL),
                      F.col("mom_growth_pct").cast(PCT)) \
              .orderBy(F.col("market_segment").asc_nulls_last(), F.col("order_month").asc_nulls_last())


def promotion_comparison(star: DataFrame) -> DataFrame:
    return headline(star, ("promotion_tier",)).orderBy(F.col("total_net_revenue").desc_nulls_last())


def top_products(star: DataFrame, products_dim: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` product ids with the highest net revenue, ties by smaller id.

    ``orderBy(...).limit(n)`` is planned as a per-task top-n, so only n rows
    per task reach the final merge; the name lookup joins those n rows only.
    """
    totals = star.where(F.col("product_id").isNotNull()).groupBy("product_id") \
                 .agg(F.sum("net_revenue").cast(TOTAL).alias("total_net_revenue"))
    top = totals.orderBy(F.col("total_net_revenue").desc_nulls_last(), "product_id").limit(n)
    names = products_dim.select(F.col("product_id").alias("_pid"), "product_name")
    j = F.broadcast(top).join(names, F.col("product_id") == F.col("_pid"), "left")
    return j.select("product_id", "product_name", "total_net_revenue") \
            .orderBy(F.col("total_net_revenue").desc_nulls_last(), "product_id")


def segment_breakdown(star: DataFrame) -> DataFrame:
    return star.groupBy("market_segment").agg(
        F.countDistinct("customer_id").alias("customer_count"), *headline_measures()) \
        .orderBy(F.col("market_segment").asc_nulls_last())


# Jobs over a data location.

def revenue_monthly_view(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue per segment and tier."""
    return revenue_monthly(load_sales(spark, root))


def product_performance_view(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, units and mean discount per product and tier."""
    tables = SourceTables(spark, root)
    totals = product_performance(known_buyer_sales(tables), ("product_id",))
    return totals.join(dim_product(tables.products).select(*PRODUCT), "product_id").select(
        *PRODUCT, *totals.columns[1:])


def customer_kpi_view(spark: SparkSession, root: str) -> DataFrame:
    """Per-buyer revenue, orders, mean line value and last order date."""
    return customer_kpis(load_sales(spark, root))


def load_fact(spark: SparkSession, root: str) -> DataFrame:
    """The sales fact, for measures that use no dimension."""
    tables = SourceTables(spark, root)
    return fact_sales(tables.orders, tables.lineitems)


def load_segment_fact(spark: SparkSession, root: str) -> DataFrame:
    """The sales fact with its month and the buyer's segment, for measures that use no other attribute."""
    segments = dim_customer(SourceTables(spark, root).customers).select("customer_id", "market_segment")
    return load_fact(spark, root).join(segments, "customer_id", "left") \
                                 .withColumn("month_start", month_start(F.col("order_date")))


def kpi_headline(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard headline over the star model."""
    return headline(load_fact(spark, root))


def kpi_segment_trend(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard month-over-month trend per segment over the star model."""
    return segment_trend(load_segment_fact(spark, root))


def kpi_promotion_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard headline measures per promotion tier."""
    return promotion_comparison(load_fact(spark, root))


def kpi_top_products(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard top ten product ids by net revenue."""
    return top_products(load_fact(spark, root), dim_product(SourceTables(spark, root).products))


def kpi_segment_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard buyers and headline measures per segment."""
    return segment_breakdown(load_segment_fact(spark, root))
