"""Why the reported net revenue differs from the order lines in the source, step by step."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescope.functions.pricing import net_revenue
from salescope.plans.enrichment import PENDING
from salescope.sources.tables import SourceTables

AMOUNT = T.DecimalType(29, 2)


def revenue_steps(orders: DataFrame, lineitems: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Nine steps (step_no, step, row_count, amount) from the distinct source lines to the enriched ones.

    Orders are first reduced to how many of their headers drop out and why, so
    each line meets one row, and repeated headers are multiplied, not joined.
    All steps are sums over one pass of the lines. Buyers and products have unique keys.
    """
    buyers = customers.select("c_custkey")
    unsold = F.col("o_orderstatus").isNull() | (F.col("o_orderstatus") == PENDING)
    headers = orders.join(buyers, F.col("o_custkey") == F.col("c_custkey"), "left").groupBy(F.col("o_orderkey").alias("l_orderkey")).agg(
        F.count(F.lit(1)).alias("headers"), F.count_if(unsold).alias("unsold"), F.count_if(~unsold & F.col("c_custkey").isNull()).alias("no_buyer"))
    lines = lineitems.groupBy(*lineitems.columns).agg(F.count(F.lit(1)).alias("copies")).select(
        "l_orderkey", "l_partkey", "copies", F.coalesce("l_extendedprice", F.lit(0)).alias("price"),
        F.coalesce(net_revenue("l_extendedprice", "l_discount"), F.lit(0)).alias("net"))
    joined = lines.join(headers, "l_orderkey", "left").join(products.select("p_partkey"), F.col("l_partkey") == F.col("p_partkey"), "left")

    copies, paired = F.col("copies"), F.col("headers").isNotNull()
    bought = F.when(paired, copies * (F.col("headers") - F.col("unsold") - F.col("no_buyer"))).otherwise(0)
    known = F.col("p_partkey").isNotNull()
    # What each line adds to the row count of each step.
    steps = {
        "distinct lines": F.lit(1),
        "repeated lines": copies - 1,
        "no order": F.when(~paired, -copies),
        "repeated orders": copies * (F.col("headers") - 1),
        "not sold": -copies * F.col("unsold"),
        "unknown buyer": -copies * F.col("no_buyer"),
        "unknown product": F.when(~known, -bought),
        "net revenue": F.when(known, bought),
    }

    def total(rows: Column, amount: str | None = None) -> Column:
        x = rows if amount is None else rows.cast(T.DecimalType(19, 0)) * F.col(amount)
        return F.coalesce(F.sum(x), F.lit(0)).cast("long" if amount is None else AMOUNT)

    sums = joined.agg(*(F.struct(total(rows).alias("row_count"), total(rows, "net" if step == "net revenue" else "price").alias("amount")).alias(step)
                        for step, rows in steps.items()))
    *before, last = steps
    discount = F.col(f"{last}.amount") - sum((F.col(f"{step}.amount") for step in before), F.lit(0))
    rows = [(step, F.col(f"{step}.row_count"), F.col(f"{step}.amount")) for step in before]
    rows += [("discount", F.lit(0).cast("long"), discount), (last, F.col(f"{last}.row_count"), F.col(f"{last}.amount"))]
    return sums.select(F.inline(F.array(*(F.struct(
        F.lit(no).alias("step_no"), F.lit(step).alias("step"), count.alias("row_count"), amount.cast(AMOUNT).alias("amount")) for no, (step, count, amount) in enumerate(rows, 1)))))


def revenue_source_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """From the order lines in the source to the reported net revenue, in nine steps."""
    t = SourceTables(spark, root)
    return revenue_steps(t.orders, t.lineitems, t.customers, t.products)
