"""The reporting star: a line-level sales fact, three dimensions and their join.

The fact keeps lines whose buyer or product is unknown (unlike the enriched
sales table), so the star attaches dimensions with left joins. No dimension
is forced into a broadcast: buyers and products grow with the data, and the
date dimension's size is only known after its distinct step runs, which is
exactly when adaptive execution re-plans its join (typically as a broadcast,
since it holds one row per observed day).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.functions import calendar, pricing
from salescope.plans.enrichment import non_pending
from salescope.sources.tables import SourceTables

FACT_COLUMNS = ["order_id", "product_id", "customer_id", "order_date", "quantity",
                "gross_revenue", "discount_rate", "net_revenue", "discount_amount",
                "ship_mode", "promotion_tier"]


def price_lines(lineitems: DataFrame) -> DataFrame:
    """Every line with its net revenue, discount amount and promotion tier."""
    return lineitems.select(
        "l_orderkey", "l_linenumber", "l_extendedprice", "l_discount",
        pricing.net_revenue("l_extendedprice", "l_discount").alias("net_revenue"),
        pricing.discount_amount("l_extendedprice", "l_discount").alias("discount_amount"),
        pricing.promotion_tier("l_discount").alias("promotion_tier"),
    )


def fact_sales(orders: DataFrame, lineitems: DataFrame) -> DataFrame:
    """Lines of non-pending orders, priced and tiered, buyer and product not required."""
    o = non_pending(orders).select("o_orderkey", "o_custkey", "o_orderdate")
    li = lineitems.select("l_orderkey", "l_partkey", "l_quantity", "l_extendedprice",
                          "l_discount", "l_shipmode")
    j = o.join(li, F.col("o_orderkey") == F.col("l_orderkey"), "inner")
    return j.select(
        F.col("l_orderkey").alias("order_id"),
        F.col("l_partkey").alias("product_id"),
        F.col("o_custkey").alias("customer_id"),
        F.col("o_orderdate").alias("order_date"),
        F.col("l_quantity").alias("quantity"),
        F.col("l_extendedprice").alias("gross_revenue"),
        F.col("l_discount").alias("discount_rate"),
        pricing.net_revenue("l_extendedprice", "l_discount").alias("net_revenue"),
        pricing.discount_amount("l_extendedprice", "l_discount").alias("discount_amount"),
        F.col("l_shipmode").alias("ship_mode"),
        pricing.promotion_tier("l_discount").alias("promotion_tier"),
    )


def known_buyer_sales(tables: SourceTables) -> DataFrame:
    """The sales fact of known buyers, to be summed per product before products are joined.

    However many lines a product has, its totals are then one row a task to shuffle.
    """
    known = tables.orders.join(tables.customers, F.col("o_custkey") == F.col("c_custkey"), "left_semi")
    return fact_sales(known, tables.lineitems)


def dim_customer(customers: DataFrame) -> DataFrame:
    """Buyer attributes under reporting names, values as stored."""
    return customers.select(
        F.col("c_custkey").alias("customer_id"),
        F.col("c_name").alias("customer_name"),
        F.col("c_mktsegment").alias("market_segment"),
        F.col("c_nationkey").alias("nation_id"),
    )


def dim_product(products: DataFrame) -> DataFrame:
    """Product attributes under reporting names, values as stored."""
    return products.select(
        F.col("p_partkey").alias("product_id"),
        F.col("p_name").alias("product_name"),
        F.col("p_mfgr").alias("manufacturer"),
        F.col("p_type").alias("product_type"),
        F.col("p_size").alias("product_size"),
        F.col("p_retailprice").alias("retail_price"),
    )


def dim_date(orders: DataFrame) -> DataFrame:
    """Observed order dates (any status) with calendar attributes; not a full calendar."""
    d = F.col("order_date")
    dates = orders.select(F.col("o_orderdate").alias("order_date")).distinct()
    return dates.select(
        d,
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        calendar.month_name(d).alias("month_name"),
        F.dayofmonth(d).alias("day"),
        calendar.month_start(d).alias("month_start"),
        calendar.quarter_start(d).alias("quarter_start"),
        calendar.quarter_label(d).alias("quarter_label"),
    )


def star_join(fact: DataFrame, customers_dim: DataFrame, products_dim: DataFrame,
              dates_dim: DataFrame) -> DataFrame:
    """Attach dimension attributes to every fact row; no fact row is dropped."""
    c = customers_dim.withColumnRenamed("customer_id", "_c_id")
    p = products_dim.withColumnRenamed("product_id", "_p_id")
    d = dates_dim.withColumnRenamed("order_date", "_d_date")
    j = (fact.join(c, F.col("customer_id") == F.col("_c_id"), "left")
             .join(p, F.col("product_id") == F.col("_p_id"), "left")
             .join(d, F.col("order_date") == F.col("_d_date"), "left"))
    return j.select(*FACT_COLUMNS, "customer_name", "market_segment", "nation_id",
                    "product_name", "manufacturer", "product_type", "product_size",
                    "retail_price", "year", "quarter", "month", "month_name", "day",
                    "month_start", "quarter_start", "quarter_label")


def star_from(tables: SourceTables) -> DataFrame:
    return star_join(fact_sales(tables.orders, tables.lineitems), dim_customer(tables.customers),
                     dim_product(tables.products), dim_date(tables.orders))


def load_star(spark: SparkSession, root: str) -> DataFrame:
    return star_from(SourceTables(spark, root))


# Jobs over a data location.

def line_pricing_measures(spark: SparkSession, root: str) -> DataFrame:
    """Every raw line priced: net revenue, discount amount, promotion tier."""
    return price_lines(SourceTables(spark, root).lineitems)


def fact_sales_view(spark: SparkSession, root: str) -> DataFrame:
    """Line-level sales fact of non-pending orders."""
    t = SourceTables(spark, root)
    return fact_sales(t.orders, t.lineitems)


def dim_customer_view(spark: SparkSession, root: str) -> DataFrame:
    """Customer dimension."""
    return dim_customer(SourceTables(spark, root).customers)


def dim_product_view(spark: SparkSession, root: str) -> DataFrame:
    """Product dimension."""
    return dim_product(SourceTables(spark, root).products)


def dim_date_view(spark: SparkSession, root: str) -> DataFrame:
    """Date dimension of observed order dates."""
    return dim_date(SourceTables(spark, root).orders)


def star_sales_model(spark: SparkSession, root: str) -> DataFrame:
    """The sales fact with buyer, product and date attributes attached."""
    return load_star(spark, root)
