"""Market baskets: frequent product sets, pair affinity and promotion spillover.

Baskets are the distinct products of each order. Sets of any size are mined with
Spark ML's FP-Growth. Pairs are counted directly: an order has a handful of
lines, so it has few pairs, and no list of products is gathered anywhere.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescope.functions.decimals import round_ratio
from salescope.plans.enrichment import load_sales
from salescope.session import checkpointed

MEAN = T.DecimalType(28, 2)
PCT = T.DecimalType(38, 2)

# Minimum share of orders for a frequent product set, and its floor in orders.
SET_MIN_SHARE_PER_MILLE = 5
SET_MIN_ORDERS = 2
# Minimum orders shared by a product pair.
PAIR_MIN_ORDERS = 3
# Products offered to a buyer.
OFFERS = 5
# Lists of similar products are cut at this place and at each doubling of it (a power of two).
FIRST_STRETCH = 32


def baskets(sales: DataFrame) -> DataFrame:
    """One row per order: the distinct product ids bought in it.

    Callers checkpoint the baskets (reliably, to the shared checkpoint folder)
    before mining, so counting and mining read the same stored baskets.
    """
    return sales.where(F.col("product_id").isNotNull()) \
                .select("order_id", "product_id").distinct() \
                .groupBy("order_id").agg(F.collect_list("product_id").alias("items"))


def _mine(b: DataFrame, n_orders: int, min_count: int) -> DataFrame:
    """Every itemset held by at least ``min_count`` of ``n_orders`` baskets."""
    # FP-Growth keeps sets with freq >= ceil(minSupport * n); half an order
    # below the wanted count makes that ceiling exactly min_count.
    support = (min_count - 0.5) / n_orders
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=1.0).fit(b)
    return model.freqItemsets


def frequent_sets(sales: DataFrame, share_per_mille: int = SET_MIN_SHARE_PER_MILLE,
                  floor: int = SET_MIN_ORDERS) -> DataFrame:
    """All sets of two or more products held by at least the minimum share of orders."""
    b = checkpointed(baskets(sales))
    m = b.count()
    schema = "product_ids array<bigint>, set_size int, order_count bigint"
    if m == 0:
        return sales.sparkSession.createDataFrame([], schema)
    min_count = max(floor, -(-share_per_mille * m // 1000))
    sets = _mine(b, m, min_count).where(F.size("items") >= 2)
    out = sets.select(F.array_sort("items").alias("product_ids"),
                      F.size("items").alias("set_size"),
                      F.col("freq").alias("order_count"))
    return out


def shared_orders(b: DataFrame, min_orders: int) -> DataFrame:
    """product_a, product_b (the greater id) and together_orders of pairs in at least ``min_orders`` baskets."""
    each = b.select("items", F.posexplode(F.array_sort("items")).alias("_i", "product_a"))
    rest = F.slice(F.array_sort("items"), F.col("_i") + 2, F.size("items"))
    return each.select("product_a", F.explode(rest).alias("product_b")).groupBy("product_a", "product_b") \
               .agg(F.count(F.lit(1)).alias("together_orders")).where(F.col("together_orders") >= min_orders)


def orders_of_products(b: DataFrame) -> DataFrame:
    return b.select(F.explode("items").alias("product")).groupBy("product").agg(F.count(F.lit(1)).alias("orders"))


def pair_affinity(sales: DataFrame, min_orders: int = PAIR_MIN_ORDERS) -> DataFrame:
    """Product pairs bought together in at least ``min_orders`` orders, with
    each product's order count, confidence a -> b and lift."""
    b = checkpointed(baskets(sales))
    pairs, orders = shared_orders(b, min_orders), orders_of_products(b)
    j = pairs.join(orders.toDF("product_a", "orders_a"), "product_a").join(orders.toDF("product_b", "orders_b"), "product_b")
    return j.select(
        "product_a", "product_b", "together_orders", "orders_a", "orders_b",
        (F.col("together_orders") / F.col("orders_a")).alias("confidence_a_b"),
        (F.col("together_orders") * F.lit(b.count()) / (F.col("orders_a") * F.col("orders_b"))).alias("lift"))


def next_offers(sales: DataFrame, offers: int = OFFERS, min_orders: int = PAIR_MIN_ORDERS) -> DataFrame:
    """For each buyer the ``offers`` products it never bought that are most similar to one it bought.

    Two products are as similar as the share of orders with either that have
    both. Of a bought product only its most similar ones can be offered: at most
    the buyer's other products stand before the best ``offers`` new ones. So a
    buyer of few products meets the head of each list, not all of it.
    """
    b = checkpointed(baskets(sales))
    orders = orders_of_products(b)
    pairs = shared_orders(b, min_orders).join(orders.toDF("product_a", "orders_a"), "product_a").join(orders.toDF("product_b", "orders_b"), "product_b")
    score = F.col("together_orders") / (F.col("orders_a") + F.col("orders_b") - F.col("together_orders"))
    ways = F.array(F.struct(F.col("product_a").alias("bought"), F.col("product_b").alias("product_id")),
                   F.struct(F.col("product_b").alias("bought"), F.col("product_a").alias("product_id")))
    best_first = [F.col("score").desc(), F.col("product_id")]
    similar = pairs.select(score.alias("score"), F.inline(ways)).withColumn("place", F.row_number().over(Window.partitionBy("bought").orderBy(*best_first)))

    def stretch(place: Column) -> Column:
        return F.floor(F.log2(F.greatest(place, F.lit(FIRST_STRETCH)))).cast("int")


    owned = checkpointed(sales.select("customer_id", F.col("product_id").alias("bought")).distinct())
    counted = owned.join(owned.groupBy("customer_id").agg(F.count(F.lit(1)).alias("products")), "customer_id")
    needed = F.sequence(stretch(F.lit(1)), stretch(F.col("products") + offers - 1))
    met = counted.withColumn("stretch", F.explode(needed)).join(similar.withColumn("stretch", stretch(F.col("place"))), ["bought", "stretch"]) \
                 .where(F.col("place") < F.col("products") + offers)
    scored = met.groupBy("customer_id", "product_id").agg(F.max(F.struct("score", (-F.col("bought")).alias("because"))).alias("best"))
    new = scored.join(owned.withColumnRenamed("bought", "product_id"), ["customer_id", "product_id"], "left_anti").select(
        "customer_id", "product_id", (-F.col("best.because")).alias("because_product_id"), "best.score")
    ranked = new.withColumn("offer_rank", F.row_number().over(Window.partitionBy("customer_id").orderBy(*best_first)))
    return ranked.where(F.col("offer_rank") <= offers).select("customer_id", "offer_rank", "product_id", "because_product_id", "score")


def basket_spillover(sales: DataFrame) -> DataFrame:
    """Per segment: orders with and without a promoted line (discount above 0),
    and the mean revenue of an unpromoted line in each, so a promotion's halo on
    the rest of the basket shows as the ratio of the two means.

    Each order is first reduced to one row (partial aggregation by order), so
    the per-segment step only sees one row per order.
    """
    promoted = F.coalesce(F.col("discount_rate") > 0, F.lit(False))
    plain = F.when(~promoted, F.col("net_revenue"))
    per_order = sales.groupBy("market_segment", "order_id").agg(
        F.max(promoted).alias("_has_promo"), F.sum(plain).alias("_plain"), F.count(plain).alias("_lines"))
    has = F.col("_has_promo")
    agg = per_order.groupBy("market_segment").agg(
        F.count(F.when(has, 1)).alias("promoted_orders"),
        F.count(F.when(~has, 1)).alias("plain_orders"),
        F.sum(F.when(has, F.col("_plain"))).alias("_sp"), F.sum(F.when(has, F.col("_lines"))).alias("_lp"),
        F.sum(F.when(~has, F.col("_plain"))).alias("_sn"), F.sum(F.when(~has, F.col("_lines"))).alias("_ln"))
    # (sp/lp) / (sn/ln) - 1 = (sp*ln - sn*lp) / (lp*sn), rounded once
    uplift = round_ratio((F.col("_sp") * F.col("_ln") - F.col("_sn") * F.col("_lp")) * F.lit(100),
                         F.col("_lp") * F.col("_sn"))
    return agg.select("market_segment", "promoted_orders", "plain_orders",
                      round_ratio("_sp", "_lp").cast(MEAN).alias("plain_line_revenue_beside_promotion"),
                      round_ratio("_sn", "_ln").cast(MEAN).alias("plain_line_revenue_without_promotion"),
                      uplift.cast(PCT).alias("halo_pct"))


# Jobs over a data location.

def frequent_product_sets(spark: SparkSession, root: str) -> DataFrame:
    """Product sets bought together in at least half a percent of orders."""
    return frequent_sets(load_sales(spark, root))


def promoted_basket_spillover(spark: SparkSession, root: str) -> DataFrame:
    """Revenue of an unpromoted line in orders with and without a promotion."""
    return basket_spillover(load_sales(spark, root))


def product_pair_affinity(spark: SparkSession, root: str) -> DataFrame:
    """Co-purchase counts, confidence and lift of product pairs."""
    return pair_affinity(load_sales(spark, root))


def buyer_product_offers(spark: SparkSession, root: str) -> DataFrame:
    """Five new products for each buyer that go best with something it bought."""
    return next_offers(load_sales(spark, root))
