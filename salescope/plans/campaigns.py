"""What planned promotion campaigns cost and what they sold.

A campaign promotes one product or, if it names none, a whole category, from its
start date to its end date. Campaigns overlap, and lines carry discounts outside of them too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescope.functions.decimals import round_pct
from salescope.operators.ranges import range_totals
from salescope.plans.analyses import TOTAL, with_supply_cost
from salescope.plans.enrichment import enrich_sales, sales_from
from salescope.sources.tables import SourceTables

UNITS = T.DecimalType(22, 2)
PCT = T.DecimalType(38, 2)
MARGIN = T.DecimalType(29, 2)


def campaign_of_day(campaigns: DataFrame, target: str) -> DataFrame:
    """The campaign (start_date, campaign_id, planned_rate) in force on each day of each ``target``:
    the one that started last, the greatest id of equals."""
    days = campaigns.where(F.col(target).isNotNull() & (F.col("first") <= F.col("last"))).select(
        target, F.explode(F.sequence("first", "last")).alias("day"), F.struct("start_date", "campaign_id", "planned_rate").alias("campaign"))
    return days.groupBy(target, "day").agg(F.max("campaign").alias("campaign"))


def attribute_discounts(sales: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Discounts given on ``sales`` by the campaign in force, against the cost at its planned rate.

    A campaign on the product goes before one on its category. Campaigns are
    spread over their days, within the days that have sales, so that lines find
    theirs by equal keys; the lines themselves are never copied. The days of
    products grow with the data, which their campaigns' own size does not show,
    so they are merged with the lines and never broadcast.
    """
    given = sales.where("discount_rate != 0").select("product_id", "product_type", "order_date", "gross_revenue", "discount_amount")
    first, last = sales.agg(F.min("order_date"), F.max("order_date")).first()
    dated = campaigns.withColumn("first", F.greatest("start_date", F.lit(first).cast("date"))).withColumn(
        "last", F.when(F.col("end_date").isNotNull(), F.least("end_date", F.lit(last).cast("date"))))
    by_product = campaign_of_day(dated, "p_partkey").toDF("product_id", "order_date", "of_product")
    by_category = campaign_of_day(dated.where("p_partkey is null"), "p_type").toDF("product_type", "order_date", "of_category")
    found = given.join(by_product.hint("merge"), ["product_id", "order_date"], "left").join(by_category, ["product_type", "order_date"], "left")
    costs = found.withColumn("campaign", F.coalesce("of_product", "of_category")).groupBy(F.col("campaign.campaign_id").alias("id")).agg(
        F.count(F.lit(1)).alias("line_count"), F.sum("gross_revenue").alias("gross"), F.sum("discount_amount").alias("given"),
        F.sum(F.round(F.col("gross_revenue") * F.col("campaign.planned_rate"), 2)).alias("planned"))

    def total(column: str) -> Column:
        return F.coalesce(column, F.lit(0)).cast(TOTAL)

    planned = F.when(F.col("planned_rate").isNotNull(), total("planned")).alias("planned_discount")
    # Costs without a campaign match none and stay as a row of their own.
    return campaigns.select("campaign_id", "planned_rate").join(costs, F.col("campaign_id") == F.col("id"), "full_outer").select(
        "campaign_id", F.coalesce("line_count", F.lit(0)).alias("line_count"), total("gross").alias("total_gross_revenue"),
        total("given").alias("total_discount_given"), planned)


def days_of_targets(sales: DataFrame, amounts: dict[str, str]) -> DataFrame:
    """What sold on each order_date of each target (a struct of product and category, one of them null).

    ``amounts`` names the column of ``sales`` that each sum is over.
    """
    by_day = sales.groupBy("product_id", "product_type", "order_date").agg(*(F.sum(column).alias(name) for name, column in amounts.items()))
    of_product, of_category = F.struct(F.col("product_id").alias("product"), F.lit(None).cast("string").alias("category")), F.struct(
        F.lit(None).cast("long").alias("product"), F.col("product_type").alias("category"))
    return by_day.select(F.explode(F.array(of_product, of_category)).alias("target"), "order_date", *amounts).where(
        "target.product is not null or target.category is not null").groupBy("target", "order_date").agg(*(F.sum(name).alias(name) for name in amounts))


def before_and_during() -> Column:
    """The days of a campaign and as many just before it, for campaigns that end no earlier than they start."""
    length = F.date_diff("end_date", "start_date") + 1
    return F.array(F.struct(F.lit(True).alias("during"), F.col("start_date").alias("first"), F.col("end_date").alias("last")),
                   F.struct(F.lit(False).alias("during"), F.date_sub("start_date", length).alias("first"), F.date_sub("start_date", 1).alias("last")))


def promoted() -> Column:
    """The target of a campaign: its product or, if it names none, its category. Without either it promotes nothing."""
    return F.struct(F.col("p_partkey").alias("product"), F.when(F.col("p_partkey").isNull(), F.col("p_type")).alias("category"))


def uplift(sales: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Units and revenue of the promoted products during each campaign, against as many days just before it."""
    ranges = campaigns.where("start_date <= end_date").select("campaign_id", promoted().alias("target"), F.explode(before_and_during()).alias("span")).select("campaign_id", "target", "span.*")
    totals = range_totals(days_of_targets(sales, {"units": "quantity", "revenue": "net_revenue"}), ranges, "target", "order_date", ["units", "revenue"])

    def of(amount: str, during: bool, kind: T.DecimalType) -> Column:
        return F.sum(F.when(F.col("during") == during, F.col(amount))).cast(kind)

    out = totals.groupBy("campaign_id").agg(of("units", False, UNITS).alias("units_before"), of("units", True, UNITS).alias("units_during"),
                                            of("revenue", False, TOTAL).alias("revenue_before"), of("revenue", True, TOTAL).alias("revenue_during"))
    pct = {f"{a}_uplift_pct": round_pct(F.col(f"{a}_during") - F.col(f"{a}_before"), f"{a}_before").cast(PCT) for a in ("units", "revenue")}
    return out.withColumns(pct).select("campaign_id", "units_before", "units_during", "units_uplift_pct", "revenue_before", "revenue_during", "revenue_uplift_pct")


def margin_effect(sales: DataFrame, campaigns: DataFrame, products: DataFrame) -> DataFrame:
    """Gross margin before and during each campaign, on what it promotes and on the rest of the product's category.

    ``sales`` has the margin of each line. The neighbours' margin is that of the
    whole category less that of the promoted product, so no line is copied for
    the products it stands beside. Campaigns on a category have no neighbours.
    """
    around = F.struct(F.lit(None).cast("long").alias("product"), F.col("around").alias("category"))
    both = F.array(F.struct(F.lit(True).alias("own"), promoted().alias("target")), F.struct(F.lit(False).alias("own"), around.alias("target")))
    types = products.select("p_partkey", F.col("p_type").alias("around"))
    sides = campaigns.where("start_date <= end_date").join(types, "p_partkey", "left").select(
        "campaign_id", before_and_during().alias("spans"), F.explode(both).alias("side")).select("campaign_id", "spans", "side.*")
    ranges = sides.where("own or target.category is not null").select("campaign_id", "own", "target", F.inline("spans"))
    totals = range_totals(days_of_targets(sales, {"margin": "margin"}), ranges, "target", "order_date", ["margin"])

    def of(own: bool, during: bool) -> Column:
        return F.sum(F.when((F.col("own") == own) & (F.col("during") == during), F.col("margin"))).cast(MARGIN)

    out = totals.groupBy("campaign_id").agg(of(True, False).alias("own_before"), of(True, True).alias("own_during"),
                                            of(False, False).alias("category_before"), of(False, True).alias("category_during"))
    out = out.withColumns({f"neighbours_{x}": F.coalesce(F.col(f"category_{x}") - F.col(f"own_{x}"), F.lit(0)).cast(MARGIN) for x in ("before", "during")})
    effect = F.col("own_during") - F.col("own_before") + F.col("neighbours_during") - F.col("neighbours_before")
    return out.select("campaign_id", "own_before", "own_during", "neighbours_before", "neighbours_during", effect.cast(T.DecimalType(32, 2)).alias("margin_effect"))


# Jobs over a data location.

def campaign_discount_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Discounts given on order lines by planned campaign, against what its planned rate would have cost."""
    t = SourceTables(spark, root)
    return attribute_discounts(sales_from(t), t.read("promotion_calendar"))


def campaign_volume_uplift(spark: SparkSession, root: str) -> DataFrame:
    """Units and revenue of promoted products during each campaign, against the days just before it."""
    t = SourceTables(spark, root)
    return uplift(sales_from(t), t.read("promotion_calendar"))


def campaign_margin_effect(spark: SparkSession, root: str) -> DataFrame:
    """What each campaign did to gross margin, on the promoted products and on the rest of their category."""
    t = SourceTables(spark, root)
    sales = with_supply_cost(enrich_sales(t.orders, t.lineitems, t.customers, t.products, extra_line_columns=("l_suppkey",)), t.read("supply_costs"))
    return margin_effect(sales.withColumn("margin", F.col("net_revenue") - F.col("line_cost")), t.read("promotion_calendar"), t.products)
