"""Checks and profiles of the source tables.

These jobs report problems (repeated keys, orphans, late loads) without
changing data; the cleaning jobs in ``salescope.plans.cleaning`` act on them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescope.functions import calendar, pricing
from salescope.operators.dedup import key_versions
from salescope.session import run_dir
from salescope.sources.tables import SourceTables

TOTAL = T.DecimalType(28, 2)


def preview(df: DataFrame, n: int = 10) -> DataFrame:
    """``n`` rows of a table, unchanged and unordered, for eyeballing."""
    return df.limit(n)


def order_profile(orders: DataFrame) -> DataFrame:
    """One summary row: non-null counts, non-positive totals, date coverage."""
    return orders.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count("o_orderkey").alias("order_key_count"),
        F.count("o_custkey").alias("cust_key_count"),
        F.count("o_totalprice").alias("price_count"),
        F.count("o_orderdate").alias("date_count"),
        # sum, not count_if: an empty table reports null here.
        F.sum(F.when(F.col("o_totalprice") <= 0, 1).otherwise(0)).cast("bigint").alias("negative_prices"),
        F.min("o_orderdate").alias("earliest_order"),
        F.max("o_orderdate").alias("latest_order"),
        F.countDistinct(F.year("o_orderdate")).alias("years_of_data"),
    )


def repeated_keys(df: DataFrame, keys: tuple[str, ...] = ("o_orderkey",)) -> DataFrame:
    """Keys held by more than one row, with their row counts."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("cnt")).where(F.col("cnt") > 1)


def quality_report(orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The one-row order profile plus the list of repeated order keys.

    The repeated-key count joins the profile without a cross join: both
    one-row results are unioned and folded with ``max``.
    """
    profile = order_profile(orders)
    dups = repeated_keys(orders)
    dup_count = dups.where(F.col("o_orderkey").isNotNull()) \
                    .agg(F.count(F.lit(1)).alias("duplicate_keys"))
    cols = profile.columns + ["duplicate_keys"]
    a = profile.withColumn("duplicate_keys", F.lit(None).cast("bigint"))
    b = dup_count.select(*[F.lit(None).cast(profile.schema[c].dataType).alias(c)
                           for c in profile.columns], "duplicate_keys")
    folded = a.unionByName(b).agg(*[F.max(c).alias(c) for c in cols])
    return folded, dups


def duplicate_lines(lineitems: DataFrame) -> DataFrame:
    """Line keys on more than one row, with row count and distinct versions."""
    return key_versions(lineitems, ["l_orderkey", "l_linenumber"]).where(F.col("cnt") > 1)


ORDER_MISSING = "order missing"
CUSTOMER_MISSING = "customer missing"
PRODUCT_MISSING = "product missing"


def orphan_lines(lineitems: DataFrame, orders: DataFrame, customers: DataFrame,
                 products: DataFrame) -> DataFrame:
    """Lines whose order, buyer or product is unknown, counted per issue.

    Each side is first reduced to one row per key (order key with a flag for
    a known buyer; distinct product keys), so joining back to the lines never
    multiplies them.
    """
    known_c = customers.select(F.col("c_custkey").alias("_ck")).distinct()
    per_order = (orders.select("o_orderkey", "o_custkey")
                 .join(known_c, F.col("o_custkey") == F.col("_ck"), "left")
                 .groupBy("o_orderkey")
                 .agg(F.max(F.col("_ck").isNotNull()).alias("_buyer_known")))
    known_p = products.select(F.col("p_partkey").alias("_pk")).distinct() \
                      .withColumn("_product_known", F.lit(True))
    li = lineitems.select("l_orderkey", "l_partkey", "l_extendedprice")
    j = (li.join(per_order, li.l_orderkey == per_order.o_orderkey, "left")
           .join(known_p, li.l_partkey == known_p._pk, "left"))
    issues = F.array(
        F.when(F.col("o_orderkey").isNull(), F.lit(ORDER_MISSING)),
        F.when(F.col("o_orderkey").isNotNull() & ~F.col("_buyer_known"), F.lit(CUSTOMER_MISSING)),
        F.when(F.col("_product_known").isNull(), F.lit(PRODUCT_MISSING)),
    )
    exploded = j.select(F.explode(issues).alias("issue"), "l_extendedprice") \
                .where(F.col("issue").isNotNull())
    return exploded.groupBy("issue").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("l_extendedprice").cast(TOTAL).alias("gross_total"))


def headers_without_lines(orders: DataFrame, lineitems: DataFrame) -> DataFrame:
    """Order keys with no line at all, with their number of header rows."""
    counts = orders.where(F.col("o_orderkey").isNotNull()).groupBy("o_orderkey") \
                   .agg(F.count(F.lit(1)).alias("header_rows"))
    line_keys = lineitems.select(F.col("l_orderkey")).distinct()
    return counts.join(line_keys, counts.o_orderkey == line_keys.l_orderkey, "left_anti")


LATE_AFTER_DAYS = 7


def late_arrivals(orders: DataFrame, late_after: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per order month: header rows, rows loaded more than a week late, worst lag."""
    dated = orders.where(F.col("o_orderdate").isNotNull()) \
                  .withColumn("_lag", calendar.whole_days_since("o_orderdate", "o_loaded_at"))
    return dated.groupBy(calendar.month_start("o_orderdate").alias("order_month")).agg(
        F.count(F.lit(1)).alias("header_rows"),
        F.count(F.when(F.col("_lag") > late_after, 1)).alias("late_rows"),
        F.max("_lag").alias("max_lag_days"),
    )


def discount_histogram(lineitems: DataFrame) -> DataFrame:
    """Lines and gross value at each discount rate, with the rate's tier."""
    return lineitems.groupBy("l_discount").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("l_extendedprice").cast(TOTAL).alias("gross_total"),
    ).withColumn("promotion_tier", pricing.promotion_tier("l_discount"))


# Jobs over a data location.

def source_preview(spark: SparkSession, root: str) -> DataFrame:
    """Ten rows of the landed order headers."""
    return preview(SourceTables(spark, root).orders, 10)


def source_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """One-row profile of the order headers; the repeated keys are stored beside it, under the shared folder."""
    report, repeated = quality_report(SourceTables(spark, root).orders)
    repeated.write.parquet(f"{run_dir(spark, 'source_quality_report')}/repeated_order_keys")
    return report


def duplicate_order_keys(spark: SparkSession, root: str) -> DataFrame:
    """Order keys on more than one header row."""
    return repeated_keys(SourceTables(spark, root).orders.where("o_orderkey is not null"))


def duplicate_line_keys(spark: SparkSession, root: str) -> DataFrame:
    """Order-line keys on more than one row."""
    return duplicate_lines(SourceTables(spark, root).lineitems)


def orphan_line_report(spark: SparkSession, root: str) -> DataFrame:
    """Lines with an unknown order, buyer or product, per issue."""
    t = SourceTables(spark, root)
    return orphan_lines(t.lineitems, t.orders, t.customers, t.products)


def orders_without_lines(spark: SparkSession, root: str) -> DataFrame:
    """Order headers with no line."""
    t = SourceTables(spark, root)
    return headers_without_lines(t.orders, t.lineitems)


def late_arrival_profile(spark: SparkSession, root: str) -> DataFrame:
    """How late headers load relative to their order date, per order month."""
    return late_arrivals(SourceTables(spark, root).orders)


def discount_rate_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Lines per discount rate with its promotion tier."""
    return discount_histogram(SourceTables(spark, root).lineitems)
