"""Why revenue moved: segments as they were, list prices, effects by manufacturer, and what is behind unusual months."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescope.functions.decimals import round_mean, round_pct
from salescope.operators.ranges import range_totals
from salescope.plans.analyses import NORMAL, TOTAL, revenue_anomalies
from salescope.plans.changes import build_history
from salescope.plans.enrichment import load_sales, sales_from
from salescope.sources.tables import SourceTables

MEAN = T.DecimalType(18, 2)
PCT = T.DecimalType(38, 2)


def revenue_by_segment_at_sale(sales: DataFrame, history: DataFrame) -> DataFrame:
    """Monthly revenue per segment that buyers had when they ordered, against the one they have in ``sales``.

    ``history`` has each buyer's versions. Sales are summed per buyer and day
    before they meet them, so a buyer with very many lines is a few rows a day.
    """
    daily = sales.where("order_date is not null").groupBy("customer_id", "order_date", "order_month", "market_segment").agg(F.sum("net_revenue").alias("revenue"))
    versions = history.select("c_custkey", F.col("c_mktsegment").alias("segment_at_sale"), "valid_from", "valid_to")
    ordered = F.col("order_date").cast("timestamp_ntz")
    valid = (F.col("valid_from") <= ordered) & (F.col("valid_to").isNull() | (F.col("valid_to") > ordered))
    placed = daily.join(versions, (F.col("customer_id") == F.col("c_custkey")) & valid, "left")
    none = F.lit(None).cast("decimal(38,2)")
    each = F.array(F.struct(F.col("segment_at_sale").alias("market_segment"), F.col("revenue").cast("decimal(38,2)").alias("sold"), none.alias("master")),
                   F.struct("market_segment", none.alias("sold"), F.col("revenue").cast("decimal(38,2)").alias("master")))
    sums = placed.select("order_month", F.explode(each).alias("e")).groupBy("order_month", "e.market_segment").agg(
        F.coalesce(F.sum("e.sold"), F.lit(0)).cast(TOTAL).alias("revenue_as_sold"), F.coalesce(F.sum("e.master"), F.lit(0)).cast(TOTAL).alias("revenue_by_master"))
    return sums.withColumn("moved_revenue", (F.col("revenue_as_sold") - F.col("revenue_by_master")).cast(T.DecimalType(29, 2)))


def price_periods(list_prices: DataFrame) -> DataFrame:
    """The periods (product_id, first, last, price, old_price) in which each product had one list price; old_price is null in its first one."""
    of_product = Window.partitionBy("product_id").orderBy("first")
    rows = list_prices.where("list_price is not null").distinct().select(F.col("p_partkey").alias("product_id"), F.col("valid_from").alias("first"), F.col("list_price").alias("price"))
    starts = rows.withColumn("old_price", F.lag("price").over(of_product)).where("old_price is null or price != old_price")
    return starts.withColumn("last", F.coalesce(F.date_sub(F.lead("first").over(of_product), 1), F.lit("9999-12-31").cast("date")))


def price_change_impact(sales: DataFrame, list_prices: DataFrame) -> DataFrame:
    """Units per line in the periods before and after each list price change."""
    daily = sales.where("quantity is not null").groupBy("product_id", "order_date").agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"))
    periods = range_totals(daily, price_periods(list_prices), "product_id", "order_date", ["lines", "units"])
    before = Window.partitionBy("product_id").orderBy("first")
    changes = periods.withColumns({"lines_before": F.lag("lines").over(before), "units_before": F.lag("units").over(before)}).where("old_price is not null")
    # (u / l) / (u0 / l0) - 1 with whole numbers of lines, in one exact ratio.
    base = F.col("units_before") * F.col("lines")
    pct = round_pct(F.col("units") * F.col("lines_before") - base, base)
    return changes.select(
        "product_id", F.col("first").alias("valid_from"), "old_price", F.col("price").alias("new_price"),
        F.col("lines_before").cast("long").alias("lines_before"), round_mean("units_before", "lines_before").cast(MEAN).alias("avg_units_before"),
        F.col("lines").cast("long").alias("lines_after"), round_mean("units", "lines").cast(MEAN).alias("avg_units_after"),
        F.when((F.col("lines") > 0) & (F.col("lines_before") > 0), pct).cast(PCT).alias("units_change_pct"))


def change_bridge(sales: DataFrame) -> DataFrame:
    """Each manufacturer's revenue change on the year before, split by what caused it.

    A product sold in both years has a volume, a price and a discount effect,
    which add up to its change; new and dropped products change the assortment.
    """
    whole = sales.where("order_year is not null and quantity is not null and gross_revenue is not null and net_revenue is not null")
    yearly = whole.groupBy("product_id", "manufacturer", "order_year").agg(
        F.sum("quantity").alias("u"), F.sum("gross_revenue").alias("g"), F.sum("net_revenue").alias("n"))
    # Each year's sums count for that year and, as the year before, for the next.
    both = F.array(F.struct("order_year", "u", "g", "n", *(F.lit(None).cast("decimal(38,2)").alias(x) for x in ("u0", "g0", "n0"))),
                   F.struct((F.col("order_year") + 1).alias("order_year"), *(F.lit(None).cast("decimal(38,2)").alias(x) for x in "ugn"),
                            *(F.col(x).cast("decimal(38,2)").alias(f"{x}0") for x in "ugn")))
    pairs = yearly.withColumns({x: F.col(x).cast("decimal(38,2)") for x in "ugn"}).select("product_id", "manufacturer", F.explode(both).alias("y")).groupBy(
        "product_id", "manufacturer", "y.order_year").agg(*(F.coalesce(F.sum(f"y.{x}"), F.lit(0)).alias(x) for x in ("u", "g", "n", "u0", "g0", "n0")))
    years = yearly.select("order_year").distinct()
    compared = years.join(years.select((F.col("order_year") + 1).alias("order_year")), "order_year", "left_semi")

    u, g, n, u0, g0, n0 = (F.col(x).cast("double") for x in ("u", "g", "n", "u0", "g0", "n0"))
    lasting = F.least("u", "g", "n", "u0", "g0", "n0") > 0
    effects = {"volume_effect": F.when(lasting, (u - u0) * n0 / u0), "price_effect": F.when(lasting, (g - u * g0 / u0) * n0 / g0),
               "discount_effect": F.when(lasting, n - g * n0 / g0), "assortment_effect": F.when(~lasting, n - n0)}
    return pairs.join(compared, "order_year", "left_semi").groupBy("order_year", "manufacturer").agg(
        F.sum("n0").cast(TOTAL).alias("revenue_before"), F.sum("n").cast(TOTAL).alias("revenue_now"),
        *(F.round(F.coalesce(F.sum(effect), F.lit(0.0)), 2).alias(name) for name, effect in effects.items()))


DIMENSIONS = ("market_segment", "manufacturer", "product_type", "ship_mode", "promotion_tier")


def anomaly_drivers(sales: DataFrame) -> DataFrame:
    """How far every member of each dimension was from its mean in each month of unusual revenue.

    The lines are read once and summed over all dimensions together; everything
    after that works on months and members.
    """
    cells = sales.groupBy("order_month", *DIMENSIONS).agg(F.sum("net_revenue").alias("revenue"))
    member = F.explode(F.array(*(F.struct(F.lit(d).alias("dimension"), F.col(d).alias("member")) for d in DIMENSIONS)))
    monthly = cells.select("order_month", member.alias("m"), "revenue").groupBy("order_month", "m.dimension", "m.member").agg(F.sum("revenue").alias("revenue"))
    months = revenue_anomalies(monthly.where(F.col("dimension") == DIMENSIONS[0]).withColumnRenamed("revenue", "net_revenue"))
    months = months.withColumn("months", F.count("monthly_revenue").over(Window.partitionBy(F.lit(1))))
    unusual = months.where(F.col("kpi_status") != NORMAL).select(
        F.struct("order_month").alias("month"), "months", (F.col("monthly_revenue").cast("double") - F.col("avg_revenue")).alias("unusual"),
        F.explode(F.array(*map(F.lit, DIMENSIONS))).alias("dimension"))
    # Months of a member, so that those without revenue are found as well.
    members = monthly.groupBy("dimension", "member").agg(
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("double").alias("total"), F.collect_list(F.struct(F.struct("order_month").alias("month"), "revenue")).alias("in_months"))
    revenue = F.get(F.filter("in_months", lambda x: x["month"] == F.col("month")), F.lit(0))["revenue"]
    mean = F.col("total") / F.col("months")
    out = unusual.join(members, "dimension").withColumn("month_revenue", F.coalesce(revenue, F.lit(0)).cast(TOTAL)).withColumn("mean_revenue", mean)
    deviation = F.col("month_revenue").cast("double") - F.col("mean_revenue")
    return out.select(F.col("month.order_month").alias("order_month"), "dimension", "member", "month_revenue", "mean_revenue",
                      deviation.alias("deviation"), (deviation / F.col("unusual") * 100).alias("share_pct"))


# Jobs over a data location.

def segment_revenue_as_sold(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue per segment as buyers were classified when they ordered, against the buyer master."""
    t = SourceTables(spark, root)
    return revenue_by_segment_at_sale(sales_from(t), build_history(t.customers, t.customer_updates))


def list_price_change_impact(spark: SparkSession, root: str) -> DataFrame:
    """Units per line before and after each list price change of a product."""
    t = SourceTables(spark, root)
    return price_change_impact(sales_from(t), t.read("list_prices"))


def revenue_change_bridge(spark: SparkSession, root: str) -> DataFrame:
    """Year-on-year revenue change per manufacturer, split into volume, price, discount and assortment."""
    return change_bridge(load_sales(spark, root))


def revenue_anomaly_drivers(spark: SparkSession, root: str) -> DataFrame:
    """What was behind each month of unusual revenue: segments, manufacturers, categories, channels and tiers."""
    return anomaly_drivers(load_sales(spark, root))
