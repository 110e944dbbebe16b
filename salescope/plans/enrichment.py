"""The enriched sales table: one row per line of a non-pending order, joined to
its buyer and product, priced, tiered and dated.

Join order matters at scale. Order headers are filtered and joined to buyers
first (the smaller side shuffled on the buyer key), then to lines on the order
key, then to products. The large line table is shuffled twice (order key,
product key) instead of three times. No side is forced into a broadcast:
buyers and products grow with the data, so adaptive execution picks a
broadcast only when the runtime size allows it, and splits skewed join
partitions (one product carries about a tenth of all lines; one buyer about
6% of orders) when it does not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.functions import calendar, pricing
from salescope.sources.tables import SourceTables

SALES_COLUMNS = [
    "order_id", "customer_id", "customer_name", "market_segment", "nation_id",
    "product_id", "product_name", "manufacturer", "product_type", "product_size",
    "quantity", "gross_revenue", "discount_rate", "tax_rate", "net_revenue",
    "discount_amount", "order_date", "order_month", "order_quarter", "order_year",
    "order_status", "ship_mode", "promotion_tier",
]

PENDING = "P"


def non_pending(orders: DataFrame) -> DataFrame:
    """Headers whose status is not exactly 'P'; a null status drops as well."""
    return orders.where(F.col("o_orderstatus") != F.lit(PENDING))


def enrich_sales(orders: DataFrame, lineitems: DataFrame, customers: DataFrame,
                 products: DataFrame, extra_line_columns: tuple[str, ...] = (),
                 extra_order_columns: tuple[str, ...] = ()) -> DataFrame:
    """Enriched sales lines from raw headers, lines, buyers and products.

    Repeated rows on any side multiply, exactly as an inner join does.
    ``extra_line_columns`` and ``extra_order_columns`` carry more raw columns
    through (for example ``l_linenumber`` or load times).
    """
    o = non_pending(orders).select("o_orderkey", "o_custkey", "o_orderdate", "o_orderstatus",
                                   *extra_order_columns)
    c = customers.select("c_custkey", "c_name", "c_mktsegment", "c_nationkey")
    line_cols = ["l_orderkey", "l_partkey", "l_quantity", "l_extendedprice", "l_discount",
                 "l_tax", "l_shipmode", *extra_line_columns]
    li = lineitems.select(*line_cols)
    p = products.select("p_partkey", "p_name", "p_mfgr", "p_type", "p_size")

    # Column names are unique across the four sides, so conditions use names
    # (safe when an input is itself derived from another input).
    joined = (o.join(c, F.col("o_custkey") == F.col("c_custkey"), "inner")
               .join(li, F.col("o_orderkey") == F.col("l_orderkey"), "inner")
               .join(p, F.col("l_partkey") == F.col("p_partkey"), "inner"))

    d = F.col("o_orderdate")
    return joined.select(
        F.col("o_orderkey").alias("order_id"),
        F.col("o_custkey").alias("customer_id"),
        F.col("c_name").alias("customer_name"),
        F.col("c_mktsegment").alias("market_segment"),
        F.col("c_nationkey").alias("nation_id"),
        F.col("l_partkey").alias("product_id"),
        F.col("p_name").alias("product_name"),
        F.col("p_mfgr").alias("manufacturer"),
        F.col("p_type").alias("product_type"),
        F.col("p_size").alias("product_size"),
        F.col("l_quantity").alias("quantity"),
        F.col("l_extendedprice").alias("gross_revenue"),
        F.col("l_discount").alias("discount_rate"),
        F.col("l_tax").alias("tax_rate"),
        pricing.net_revenue("l_extendedprice", "l_discount").alias("net_revenue"),
        pricing.discount_amount("l_extendedprice", "l_discount").alias("discount_amount"),
        d.alias("order_date"),
        calendar.month_start(d).alias("order_month"),
        calendar.quarter_start(d).alias("order_quarter"),
        F.year(d).alias("order_year"),
        F.col("o_orderstatus").alias("order_status"),
        F.col("l_shipmode").alias("ship_mode"),
        pricing.promotion_tier("l_discount").alias("promotion_tier"),
        *[F.col(c) for c in extra_line_columns],
        *[F.col(c) for c in extra_order_columns],
    )


def sales_from(tables: SourceTables) -> DataFrame:
    """Enriched sales lines built from a data location's raw tables."""
    return enrich_sales(tables.orders, tables.lineitems, tables.customers, tables.products)


def load_sales(spark: SparkSession, root: str) -> DataFrame:
    """Enriched sales lines for the tables under ``root`` (built lazily)."""
    return sales_from(SourceTables(spark, root))


# Layout of the stored staging table: filters on the year skip folders, filters on the segment skip files.
# A copy of the segment names the folders, since a folder name cannot tell empty text from null.
STAGING_LAYOUT = ("order_year", "segment_folder")


def layout_writer(sales: DataFrame, layout: tuple[str, ...] = STAGING_LAYOUT):
    """A writer that lays the table out by ``layout`` (one folder per value).

    Rows are rebalanced on the layout keys first, so each folder is written
    by few tasks (no small-file explosion); adaptive execution splits a
    folder that holds a large share of rows over several tasks.
    """
    return sales.withColumn("segment_folder", F.col("market_segment")).hint("rebalance", *layout).write.partitionBy(*layout)


def store_sales(sales: DataFrame, path: str, layout: tuple[str, ...] = STAGING_LAYOUT) -> None:
    """Store the enriched table at ``path``, replacing an earlier copy.

    Plain Parquet overwrite is not atomic; never overwrite a path that the
    same plan reads.
    """
    layout_writer(sales, layout).mode("overwrite").parquet(path)


def read_stored_sales(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read the stored staging table back, in the declared column order.

    Passing the table's schema keeps partition values (such as a segment
    that looks like a number) typed as they were written.
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path).select(*SALES_COLUMNS)
