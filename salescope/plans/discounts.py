"""Which discount rate should earn the most gross margin in each product category."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.plans.enrichment import enrich_sales
from salescope.sources.tables import SourceTables

# Rates are searched in steps of one percent, as they are given.
HIGHEST_RATE = 10
# The last months tell how well the demand learnt from the others holds.
HELD_OUT_MONTHS = 12
# Lines without discount information count this much towards no response to discounts.
CAUTION = 200.0


def costed_lines(sales: DataFrame, costs: DataFrame) -> DataFrame:
    """category, month, rate, units, and the list price and supply cost of a unit, of each of ``sales`` (with l_suppkey) that has them all."""
    unit = costs.where("supply_cost is not null").dropDuplicates(["p_partkey", "s_suppkey"])
    lines = sales.where("quantity > 0 and gross_revenue > 0 and discount_rate >= 0 and order_month is not null").join(
        unit, (F.col("product_id") == F.col("p_partkey")) & (F.col("l_suppkey") == F.col("s_suppkey")))
    units = F.col("quantity").cast("double")
    return lines.select(F.col("product_type").alias("category"), F.col("order_month").alias("month"), F.col("discount_rate").cast("double").alias("rate"),
                        units.alias("units"), (F.col("gross_revenue").cast("double") / units).alias("price"), F.col("supply_cost").cast("double").alias("cost"))


def demand(lines: DataFrame) -> DataFrame:
    """Units per line as a straight line in the discount rate, per category.

    The slope is drawn towards zero where rates hardly vary, as if ``CAUTION``
    more lines at the usual spread of rates had shown no response.
    """
    spread = 0.03**2
    sums = lines.groupBy("category").agg(
        F.count(F.lit(1)).alias("lines"), F.avg("rate").alias("mean_rate"), F.avg("units").alias("mean_units"),
        F.covar_pop("rate", "units").alias("together"), F.var_pop("rate").alias("varies"), F.avg("price").alias("price"), F.avg("cost").alias("cost"))
    slope = F.col("together") * F.col("lines") / (F.col("varies") * F.col("lines") + CAUTION * spread)
    return sums.select("category", "lines", "mean_rate", "mean_units", slope.alias("slope"), "price", "cost")


def recommend_rates(lines: DataFrame) -> DataFrame:
    """The rate of most expected margin per line for each category in ``lines`` (as of ``costed_lines``).

    Demand is learnt from all but the last ``HELD_OUT_MONTHS`` months. Returns
    the expected units and margin of a line at that rate and without a
    discount, and, from the held-out months, the mean error of the units
    expected and that of taking the mean; null if the category sold nothing in them.
    """
    last = lines.agg(F.add_months(F.max("month"), -HELD_OUT_MONTHS).alias("last")).first().last
    held_out = F.col("month") > F.lit(last)
    learnt = demand(lines.where(~held_out))

    def units(rate):
        return F.greatest(F.col("mean_units") + F.col("slope") * (rate - F.col("mean_rate")), F.lit(0.0))

    def margin(rate):
        return units(rate) * (F.col("price") * (1 - rate) - F.col("cost"))

    options = F.transform(F.sequence(F.lit(0), F.lit(HIGHEST_RATE)), lambda r: F.struct(margin(r / 100).alias("margin"), (-r).alias("less"), units(r / 100).alias("units")))
    best = F.array_max(options)  # of equals the lowest rate
    tested = lines.where(held_out).select("category", "rate", F.col("units").alias("sold")).join(learnt, "category").groupBy("category").agg(
        F.sqrt(F.avg((F.col("sold") - units(F.col("rate"))) ** 2)).alias("units_error"), F.sqrt(F.avg((F.col("sold") - F.col("mean_units")) ** 2)).alias("units_error_of_mean"))
    return learnt.withColumn("best", best).join(tested.withColumnRenamed("category", "of"), F.col("category").eqNullSafe(F.col("of")), "left").select(
        F.col("category").alias("product_type"), (-F.col("best.less") / 100).cast("decimal(12,2)").alias("recommended_rate"), "lines",
        F.col("best.units").alias("expected_units"), F.col("best.margin").alias("expected_margin"), margin(F.lit(0.0)).alias("margin_without_discount"),
        "units_error", "units_error_of_mean")


# Jobs over a data location.

def discount_depth_recommendation(spark: SparkSession, root: str) -> DataFrame:
    """The discount rate that should earn the most gross margin, per product category."""
    t = SourceTables(spark, root)
    sales = enrich_sales(t.orders, t.lineitems, t.customers, t.products, extra_line_columns=("l_suppkey",))
    return recommend_rates(costed_lines(sales, t.read("supply_costs")))
