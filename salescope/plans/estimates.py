"""Cheap estimates for very large tables: distinct buyers by sketch, heavy
products, and revenue from a random sample."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescope.plans.enrichment import load_sales
from salescope.plans.star import dim_product, known_buyer_sales
from salescope.sources.tables import SourceTables
from salescope.session import checkpointed

# Relative standard deviation of the distinct-count sketch (HyperLogLog++).
DISTINCT_RSD = 0.01
# Share of all lines at which a product counts as heavy.
HEAVY_SHARE = 0.01
# Line sampling rate of the tier revenue estimate, and its seed.
SAMPLE_RATE = 0.01
SAMPLE_SEED = 20_240_101


def distinct_buyers_monthly(sales: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Sketch estimate of distinct buyers per month (fixed memory per month)."""
    return sales.where(F.col("order_month").isNotNull()).groupBy("order_month").agg(
        F.approx_count_distinct("customer_id", rsd).cast("bigint").alias("approx_customers"),
        F.count(F.lit(1)).alias("exact_lines"))


def heavy_products(sales: DataFrame, share: float = HEAVY_SHARE, products: DataFrame | None = None) -> DataFrame:
    """Products carrying at least ``share`` of all lines, with their line counts.

    With ``products``, only the lines of those count.

    Line counts per product are a partial (map-side) aggregation, so the hot
    product is pre-counted in every task; the counts are exact, which is
    within any error bound. The counts are checkpointed once, and the total N
    (the only value that reaches the Spark driver) is summed from them.
    """
    counts = sales.groupBy("product_id").agg(F.count(F.lit(1)).alias("est_lines"))
    if products is not None:
        counts = counts.join(dim_product(products).select("product_id"), "product_id")
    counts = checkpointed(counts)
    n = counts.agg(F.sum("est_lines")).first()[0] or 0
    if n == 0:
        return counts.where(F.lit(False)).withColumn("est_share_pct", F.lit(None).cast("double"))
    return counts.where(F.col("est_lines") >= F.lit(share * n)).select(
        "product_id", "est_lines", (F.col("est_lines") / F.lit(n) * 100).alias("est_share_pct"))


def sampled_tier_revenue(sales: DataFrame, rate: float = SAMPLE_RATE, seed: int = SAMPLE_SEED) -> DataFrame:
    """Revenue per tier estimated from an independent per-line sample."""
    sample = sales.sample(withReplacement=False, fraction=rate, seed=seed)
    scale = F.lit(round(1 / rate)).cast(T.DecimalType(10, 0))
    return sample.groupBy("promotion_tier").agg(
        F.count(F.lit(1)).alias("sampled_lines"),
        (F.sum("net_revenue") * scale).cast(T.DecimalType(38, 2)).alias("est_revenue"))


# Jobs over a data location.

def approx_distinct_buyers_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct buyers per month."""
    return distinct_buyers_monthly(load_sales(spark, root))


def approx_heavy_products(spark: SparkSession, root: str) -> DataFrame:
    """Products with at least one percent of all sales lines."""
    tables = SourceTables(spark, root)
    return heavy_products(known_buyer_sales(tables), products=tables.products)


def sampled_tier_revenue_estimate(spark: SparkSession, root: str) -> DataFrame:
    """Tier revenue estimated from a one-percent line sample."""
    return sampled_tier_revenue(load_sales(spark, root))
