"""Reporting tables that each load extends instead of rebuilding them from all sales.

A load touches the orders of which it brings a header or line. What these orders
added to the figures before the load is taken off, and what they add now
is put on: one row of differences for each group that changed. The differences are
appended to three stored tables, and only then is the load's attempt listed in
``merged_loads``. The published views add up the differences of listed attempts.
So all three show the same loads, a load that stopped half-way shows nowhere, and
nothing is rewritten or published again.

Figures that can't be subtracted are kept finer: a buyer's by order date, so that
the last date can move back. The buyers and products given must be those of the earlier loads.
"""

from __future__ import annotations

import datetime as dt
import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.plans.incremental import load_ends, rebuild_orders, touched_orders
from salescope.plans.pipeline import create_view
from salescope.plans.reporting import PRODUCT
from salescope.session import checkpointed, stored
from salescope.sources.tables import SourceTables
from salescope.sources.warehouse import Warehouse

AMOUNTS = ("net_revenue", "discount_amount", "quantity", "discount_rate")
# The groups of each stored table of differences.
GROUPS = {
    "monthly_changes": ("order_month", "order_year", "market_segment", "promotion_tier"),
    "product_changes": (*PRODUCT, "promotion_tier"),
    "buyer_changes": ("customer_id", "customer_name", "market_segment", "order_date"),
}
VIEWS = ("vw_revenue_monthly", "vw_product_performance", "vw_customer_kpi")
LOADS = "merged_loads"


def differences(lines: DataFrame, groups: tuple[str, ...]) -> DataFrame:
    """What ``lines`` change in each group: sums, known values, lines and orders. Lines of sign -1 are taken off."""
    sums = [F.coalesce(F.sum(a), F.lit(0)).alias(a) for a in AMOUNTS] + [F.count(a).alias(f"{a}_known") for a in AMOUNTS]
    signed = lines.groupBy(*groups, "sign").agg(*sums, F.count(F.lit(1)).alias("lines"), F.count_distinct("order_id").alias("orders"))
    figures = [c for c in signed.columns if c not in (*groups, "sign")]
    changed = signed.groupBy(*groups).agg(*(F.sum(F.when(F.col("sign") > 0, F.col(c)).otherwise(-F.col(c))).alias(c) for c in figures))
    return changed.where(F.greatest(*(F.abs(c) for c in figures)) > 0)


def _signed_lines(tables: SourceTables, start: dt.datetime | None, end: dt.datetime) -> DataFrame:
    """The lines of all orders touched by the loads from ``start`` to ``end``: as they are now, and as they were with sign -1."""
    touched = checkpointed(touched_orders(tables.orders, tables.lineitems, start, end))

    def lines(until: dt.datetime, sign: int) -> DataFrame:
        return rebuild_orders(touched, tables.orders, tables.lineitems, tables.customers, tables.products, until).withColumn("sign", F.lit(sign))

    now = lines(end, 1)
    return now if start is None else now.unionByName(lines(start, -1))


class MergedReporting:
    """The stored reporting tables of a warehouse, continued from wherever earlier runs left them."""

    def __init__(self, wh: Warehouse):
        self.wh = wh
        wh.create_layers(("staging", "reporting"))
        if wh.exists("staging", LOADS):
            wh.spark.catalog.refreshTable(wh.qualified("staging", LOADS))

    def merged_until(self) -> dt.datetime | None:
        """The end of the last load merged."""
        return self.wh.table("staging", LOADS).agg(F.max("loaded_before")).first()[0] if self.wh.exists("staging", LOADS) else None

    def _append(self, df: DataFrame, name: str) -> None:
        df.write.mode("append").format("parquet").option("path", self.wh.location("staging", name)).saveAsTable(self.wh.qualified("staging", name))

    def merge(self, tables: SourceTables, end: dt.datetime) -> None:
        """Merge all rows loaded before ``end`` and after the last merge; does nothing if there was a later one."""
        start = self.merged_until()
        if start is not None and end <= start:
            return
        attempt = uuid.uuid4().hex
        used = dict.fromkeys(("order_id", "sign", *AMOUNTS, *(c for groups in GROUPS.values() for c in groups)))
        lines = stored(_signed_lines(tables, start, end).select(*used), "touched_lines")
        for name, groups in GROUPS.items():
            self._append(differences(lines, groups).withColumn("attempt", F.lit(attempt)), name)
        self._append(self.wh.spark.createDataFrame([(end, attempt)], "loaded_before timestamp_ntz, attempt string").coalesce(1), LOADS)
        if start is None:
            for name in VIEWS:
                create_view(self.wh, name, (Path(__file__).parent / "views" / "merged" / f"{name}.sql").read_text())


def reporting_tables_merge(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue as the stored tables show it after all loads, a year of loads at a time."""
    tables, wh = SourceTables(spark, root), Warehouse.fresh(spark, "reporting_tables_merge")
    reporting = MergedReporting(wh)
    for end in load_ends(tables.orders, tables.lineitems):
        reporting.merge(tables, end)
    return wh.table("reporting", "vw_revenue_monthly")
