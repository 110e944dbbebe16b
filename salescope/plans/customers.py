"""Buyer analytics over the enriched sales table: cohorts, repeat purchases,
RFM scores, active buyers, top buyers and discount dependency.

Per-buyer work is a hash aggregation on the buyer key (partial first, so the
buyer holding ~6% of orders is pre-aggregated in every task). Global scores
use ``with_tile``, which never gathers all buyers into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescope.functions.calendar import months_between_starts
from salescope.functions.decimals import round_pct
from salescope.operators.ranking import with_tile
from salescope.plans.enrichment import load_sales
from salescope.session import checkpointed

TOTAL = T.DecimalType(28, 2)
PCT = T.DecimalType(38, 2)


def first_months(sales: DataFrame) -> DataFrame:
    """Each buyer's first month with a sale (its cohort)."""
    return sales.where(F.col("order_month").isNotNull()).groupBy("customer_id") \
                .agg(F.min("order_month").alias("cohort_month"))


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Share of each first-month cohort active n calendar months later."""
    dated = sales.where(F.col("order_month").isNotNull())
    cohorts = first_months(sales)
    active = dated.select("customer_id", "order_month").distinct() \
                  .join(cohorts, "customer_id") \
                  .withColumn("months_since", months_between_starts("order_month", "cohort_month"))
    counts = active.groupBy("cohort_month", "months_since") \
                   .agg(F.count(F.lit(1)).alias("active_customers"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    return counts.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "cohort_size", "active_customers",
        round_pct("active_customers", "cohort_size").cast(PCT).alias("retention_pct"))


def purchase_gaps(sales: DataFrame) -> DataFrame:
    """Distinct order days per buyer and the mean and longest gap between them.

    The mean of consecutive gaps telescopes to (last - first) / (days - 1).
    The longest gap needs the previous day: a window per buyer over its
    distinct order days, whose count is bounded by the calendar.
    """
    days = sales.where(F.col("order_date").isNotNull()).select("customer_id", "order_date").distinct()
    w = Window.partitionBy("customer_id").orderBy("order_date")
    gaps = days.withColumn("_gap", F.datediff("order_date", F.lag("order_date").over(w)))
    agg = gaps.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("order_days"),
        F.min("order_date").alias("_first"), F.max("order_date").alias("_last"),
        F.max("_gap").cast("int").alias("max_gap_days"))
    mean = F.when(F.col("order_days") > 1,
                  F.datediff("_last", "_first") / (F.col("order_days") - 1))
    return agg.select("customer_id", "order_days", mean.cast("double").alias("mean_gap_days"),
                      "max_gap_days")


def rfm_scores(sales: DataFrame, groups: int = 5) -> DataFrame:
    """Recency, frequency and monetary value per buyer, each scored 5 (best
    group) to 1 over equal-sized ranked groups, ties by buyer id."""
    dated = sales.where(F.col("order_date").isNotNull())
    per = dated.groupBy("customer_id").agg(
        F.max("order_date").alias("_last"),
        F.countDistinct("order_id").alias("frequency"),
        F.sum("net_revenue").cast(TOTAL).alias("monetary"))
    per = checkpointed(per)
    # the table's latest order date, from the stored per-buyer rows (one value)
    latest = per.agg(F.max("_last")).first()[0]
    per = per.withColumn("recency_days", F.datediff(F.lit(latest), "_last").cast("int"))
    cid = F.col("customer_id").asc_nulls_last()
    per = with_tile(per, [F.col("recency_days").asc_nulls_last(), cid], groups, "_r")
    per = with_tile(per, [F.col("frequency").desc_nulls_last(), cid], groups, "_f")
    per = with_tile(per, [F.col("monetary").desc_nulls_last(), cid], groups, "_m")
    top = groups + 1
    return per.select("customer_id", "recency_days", "frequency", "monetary",
                      (F.lit(top) - F.col("_r")).cast("int").alias("r_score"),
                      (F.lit(top) - F.col("_f")).cast("int").alias("f_score"),
                      (F.lit(top) - F.col("_m")).cast("int").alias("m_score"))


def active_customers(sales: DataFrame) -> DataFrame:
    """Active, new and returning buyers per month, with each group's revenue."""
    per = sales.where(F.col("order_month").isNotNull()) \
               .groupBy("customer_id", "order_month") \
               .agg(F.sum("net_revenue").alias("_rev"))
    per = per.join(first_months(sales), "customer_id")
    is_new = F.col("order_month") == F.col("cohort_month")
    zero = F.lit(0).cast(TOTAL)
    return per.groupBy("order_month").agg(
        F.count(F.lit(1)).alias("active_customers"),
        F.count(F.when(is_new, 1)).alias("new_customers"),
        F.coalesce(F.sum(F.when(is_new, F.col("_rev"))), zero).cast(TOTAL).alias("new_revenue"),
        F.coalesce(F.sum(F.when(~is_new, F.col("_rev"))), zero).cast(TOTAL).alias("returning_revenue"))


def top_customers(sales: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` buyers with the highest lifetime revenue in each segment.

    The row-number filter is planned as a partial per-task limit before the
    shuffle on segment, so a segment's buyers are never gathered whole.
    """
    per = sales.groupBy("market_segment", "customer_id", "customer_name") \
               .agg(F.sum("net_revenue").cast(TOTAL).alias("lifetime_revenue"))
    w = Window.partitionBy("market_segment").orderBy(
        F.col("lifetime_revenue").desc_nulls_last(), F.col("customer_id").asc_nulls_last(),
        F.col("customer_name").asc_nulls_last())
    return per.withColumn("position", F.row_number().over(w).cast("int")) \
              .where(F.col("position") <= n) \
              .select("market_segment", "position", "customer_id", "customer_name", "lifetime_revenue")


def discount_dependency(sales: DataFrame) -> DataFrame:
    """Share of each buyer's gross spend given as discount, and of promoted lines."""
    agg = sales.groupBy("customer_id").agg(
        F.sum("gross_revenue").cast(TOTAL).alias("gross_total"),
        F.sum("discount_amount").cast(TOTAL).alias("discount_total"),
        F.count(F.when(F.col("discount_rate") > 0, 1)).alias("_promoted"),
        F.count(F.lit(1)).alias("_lines"))
    return agg.select("customer_id", "gross_total", "discount_total",
                      round_pct("discount_total", "gross_total").cast(PCT).alias("discount_share_pct"),
                      round_pct("_promoted", "_lines").cast(PCT).alias("promoted_line_pct"))


# A buyer is at risk when the days since its last order exceed this many
# times its mean gap between order days (with at least this many order days).
CHURN_GAP_MULTIPLE = 3
CHURN_MIN_ORDER_DAYS = 3


def churn_risk(sales: DataFrame, multiple: int = CHURN_GAP_MULTIPLE,
               min_days: int = CHURN_MIN_ORDER_DAYS) -> DataFrame:
    """Buyers overdue against their own rhythm: days since the last order day
    (as of the latest order date in the table) against the mean gap between
    their order days, with lifetime revenue to rank who to win back first.

    The mean gap telescopes to (last - first) / (days - 1), so no per-buyer
    window is needed; the overdue test is exact integer arithmetic.
    """
    dated = sales.where(F.col("order_date").isNotNull())
    per = dated.groupBy("customer_id").agg(
        F.countDistinct("order_date").alias("order_days"),
        F.min("order_date").alias("_first"), F.max("order_date").alias("last_order"),
        F.sum("net_revenue").cast(TOTAL).alias("lifetime_revenue"))
    per = checkpointed(per)
    latest = per.agg(F.max("last_order")).first()[0]  # one value, from the per-buyer rows
    span = F.datediff("last_order", "_first")
    since = F.datediff(F.lit(latest), "last_order")
    gaps = F.col("order_days") - 1
    at_risk = (F.col("order_days") >= min_days) & (since * gaps > span * multiple)
    return per.where(at_risk).select(
        "customer_id", "order_days", (span / gaps).cast("double").alias("mean_gap_days"),
        since.cast("int").alias("days_since_last"), "last_order", "lifetime_revenue")


# Jobs over a data location.

def customer_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Monthly retention of first-month buyer cohorts."""
    return cohort_retention(load_sales(spark, root))


def repeat_purchase_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Order days and gaps between them per buyer."""
    return purchase_gaps(load_sales(spark, root))


def customer_rfm_scores(spark: SparkSession, root: str) -> DataFrame:
    """Recency, frequency and monetary scores per buyer."""
    return rfm_scores(load_sales(spark, root))


def monthly_active_customers(spark: SparkSession, root: str) -> DataFrame:
    """Active, new and returning buyers per month."""
    return active_customers(load_sales(spark, root))


def top_customers_per_segment(spark: SparkSession, root: str) -> DataFrame:
    """Five highest-revenue buyers per segment."""
    return top_customers(load_sales(spark, root))


def customer_churn_risk(spark: SparkSession, root: str) -> DataFrame:
    """Buyers overdue against their usual gap between order days."""
    return churn_risk(load_sales(spark, root))


def discount_dependency_by_customer(spark: SparkSession, root: str) -> DataFrame:
    """Discount share of spend and promoted-line share per buyer."""
    return discount_dependency(load_sales(spark, root))
