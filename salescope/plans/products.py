"""Product and order-value analytics over the enriched sales table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescope.functions.decimals import exact_mean, round_pct, round_ratio
from salescope.functions.pricing import NO_PROMOTION
from salescope.operators.ranking import with_group_position, with_running_total
from salescope.plans.enrichment import load_sales
from salescope.plans.star import dim_product, known_buyer_sales
from salescope.sources.tables import SourceTables

TOTAL = T.DecimalType(28, 2)
PCT = T.DecimalType(38, 2)
UNITS = T.DecimalType(22, 2)
MEAN = T.DecimalType(18, 2)

# Percentiles reported for order values, as (column, percent).
PERCENTILES = (("p50", 50), ("p90", 90), ("p99", 99))


def order_values(sales: DataFrame) -> DataFrame:
    """Net value of each order per segment; orders with a null value are left out."""
    return sales.groupBy("market_segment", "order_id") \
                .agg(F.sum("net_revenue").cast(TOTAL).alias("order_value")) \
                .where(F.col("order_value").isNotNull())


def _nearest_rank(size: Column, percent: int) -> Column:
    """ceil(percent / 100 * size) in exact integer arithmetic."""
    return F.floor((size * percent + 99) / 100).cast("bigint")


def exact_percentiles(sales: DataFrame, percentiles=PERCENTILES) -> DataFrame:
    """Nearest-rank percentiles of order value per segment, computed exactly.

    Orders are numbered inside their segment by a distributed sort (a segment
    holding a third of all orders is spread over many tasks); only the rows at
    the wanted ranks are kept and folded into one row per segment.
    """
    values = order_values(sales)
    ranked = with_group_position(values, ["market_segment"],
                                 [F.col("order_value").asc(), F.col("order_id").asc()],
                                 name="_pos", size="_n")
    wanted = [(name, _nearest_rank(F.col("_n"), pct)) for name, pct in percentiles]
    hit = F.lit(False)
    for _, rank in wanted:
        hit = hit | (F.col("_pos") == rank)
    picked = ranked.where(hit)
    return picked.groupBy("market_segment").agg(
        F.max("_n").alias("order_count"),
        *[F.max(F.when(F.col("_pos") == rank, F.col("order_value"))).alias(name)
          for name, rank in wanted])


# Relative accuracy of the approximate percentile sketch (rank error 1/accuracy).
APPROX_ACCURACY = 10_000


def approx_percentiles(sales: DataFrame, percentiles=PERCENTILES,
                       accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Percentiles of order value per segment from a bounded-memory sketch."""
    values = order_values(sales)
    fractions = [pct / 100 for _, pct in percentiles]
    agg = values.groupBy("market_segment").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.percentile_approx("order_value", fractions, accuracy).alias("_q"))
    return agg.select("market_segment", "order_count",
                      *[F.col("_q")[i].cast(TOTAL).alias(name)
                        for i, (name, _) in enumerate(percentiles)])


def pareto_share(sales: DataFrame, products: DataFrame | None = None) -> DataFrame:
    """Products by revenue with each one's cumulative share of the total.

    With ``products``, only those count.
    """
    totals = sales.groupBy("product_id").agg(F.sum("net_revenue").cast(TOTAL).alias("total_revenue")) \
                  .where(F.col("total_revenue").isNotNull())
    if products is not None:
        totals = totals.join(dim_product(products).select("product_id"), "product_id")
    order = [F.col("total_revenue").desc(), F.col("product_id").asc_nulls_last()]
    run = with_running_total(totals, order, "total_revenue", "_cum", position="position",
                             grand_total="_grand")
    return run.select("product_id", "total_revenue", F.col("position").cast("bigint"),
                      round_pct("_cum", "_grand").cast(PCT).alias("cumulative_share_pct"))


def manufacturer_share(sales: DataFrame) -> DataFrame:
    """Each manufacturer's yearly revenue, share of the year and rank in it.

    The window runs over the per-(year, manufacturer) table, one partition
    per year holding that year's manufacturers.
    """
    per = sales.where(F.col("order_year").isNotNull()) \
               .groupBy("order_year", "manufacturer") \
               .agg(F.sum("net_revenue").cast(TOTAL).alias("total_revenue"))
    year = Window.partitionBy("order_year")
    ranked = Window.partitionBy("order_year").orderBy(F.col("total_revenue").desc_nulls_last())
    return per.select("order_year", "manufacturer", "total_revenue",
                      round_pct(F.col("total_revenue"), F.sum("total_revenue").over(year))
                      .cast(PCT).alias("share_pct"),
                      F.dense_rank().over(ranked).cast("int").alias("year_rank"))


def price_realization(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Realized net price per unit against list price, per product of ``products``."""
    per = sales.where(F.col("quantity").isNotNull() & F.col("net_revenue").isNotNull()) \
               .groupBy("product_id") \
               .agg(F.sum("quantity").cast(UNITS).alias("units"),
                    F.sum("net_revenue").cast(TOTAL).alias("net_total"))
    prices = products.select(F.col("p_partkey").alias("_pid"), F.col("p_retailprice").alias("list_price"))
    j = per.join(prices, per.product_id == prices._pid)
    listed = F.col("units") * F.col("list_price")  # four decimal places
    return j.select(
        "product_id", "units", "net_total", "list_price",
        round_ratio("net_total", "units").cast(PCT).alias("realized_unit_price"),
        round_ratio(F.col("net_total") * F.lit(100), listed, input_scale=4)
        .cast(PCT).alias("realization_pct"))


def promotion_volume(sales: DataFrame) -> DataFrame:
    """Units per line by tier within each product category, against the
    category's unpromoted lines (uplift of the exact means, rounded once)."""
    per = sales.groupBy("product_type", "promotion_tier").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("quantity").cast(UNITS).alias("total_units"),
        exact_mean("quantity").cast(MEAN).alias("avg_quantity"),
        F.sum("quantity").alias("_qs"), F.count("quantity").alias("_qn"))
    base = per.where(F.col("promotion_tier") == NO_PROMOTION) \
              .select(F.col("product_type").alias("_bt"), F.col("_qs").alias("_bs"),
                      F.col("_qn").alias("_bn"))
    j = per.join(base, per.product_type.eqNullSafe(base._bt), "left")
    # (qs/qn) / (bs/bn) - 1 == (qs*bn - bs*qn) / (qn*bs)
    num = (F.col("_qs") * F.col("_bn") - F.col("_bs") * F.col("_qn")) * F.lit(100)
    den = F.col("_qn") * F.col("_bs")
    uplift = F.when(F.col("_bn") > 0, round_ratio(num, den))
    return j.select("product_type", "promotion_tier", "line_count", "total_units", "avg_quantity",
                    uplift.cast(PCT).alias("uplift_pct"))


# Jobs over a data location.

def order_value_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact nearest-rank median, p90 and p99 of order value per segment."""
    return exact_percentiles(load_sales(spark, root))


def approx_order_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-based median, p90 and p99 of order value per segment."""
    return approx_percentiles(load_sales(spark, root))


def product_pareto_share(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative revenue share of products, highest first."""
    tables = SourceTables(spark, root)
    return pareto_share(known_buyer_sales(tables), tables.products)


def manufacturer_market_share(spark: SparkSession, root: str) -> DataFrame:
    """Yearly revenue, share and rank per manufacturer."""
    return manufacturer_share(load_sales(spark, root))


def price_realization_by_product(spark: SparkSession, root: str) -> DataFrame:
    """Realized unit price against list price per product."""
    tables = SourceTables(spark, root)
    return price_realization(known_buyer_sales(tables), tables.products)


def promotion_volume_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Units per line by tier against unpromoted lines, per category."""
    return promotion_volume(load_sales(spark, root))
