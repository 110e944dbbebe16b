"""Keep the enriched sales table current load by load.

Each load batch (a window of load times) names the orders it touches: those
with a new or restated header, or a new line. Only those orders are rebuilt,
from their latest header and their distinct lines loaded so far; every other
order's lines are kept as stored. An order whose latest header is pending
(or has no status) rebuilds to no lines, which removes it. Rebuilding from
the landed rows makes a rerun of a batch produce the same table, and the
commit log lets a stopped run resume after its last committed batch.

The stored table is partitioned by order month, and a batch rewrites only
the months that hold a touched order before or after the batch (most loads
touch recent months; late rows add a few older ones). Finding those months
reads two columns of the stored table; every other month's files are reused.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.operators.snapshots import SnapshotTable, part_key
from salescope.plans.changes import in_window
from salescope.plans.cleaning import dedup_lines, latest_orders
from salescope.plans.enrichment import SALES_COLUMNS, enrich_sales
from salescope.session import checkpointed, run_dir, stored
from salescope.sources.tables import SourceTables

MERGED_COLUMNS = ["order_id", "line_number", *SALES_COLUMNS[1:]]
ORDER_COLUMNS = ("o_orderkey", "o_custkey", "o_orderdate", "o_orderstatus", "o_loaded_at")
LINE_COLUMNS = ("l_orderkey", "l_linenumber", "l_partkey", "l_quantity", "l_extendedprice", "l_discount", "l_tax", "l_shipmode")
# Partition column of the stored table.
MERGE_LAYOUT = "order_month"


def current_sales(orders: DataFrame, lineitems: DataFrame, customers: DataFrame,
                  products: DataFrame) -> DataFrame:
    """Enriched lines of the latest header per order and the distinct lines.

    Headers of one order and load time are copies, and so are lines of one order and
    number. So the columns used here tell rows apart, and texts such as comments are never shuffled.
    """
    s = enrich_sales(latest_orders(orders.select(*ORDER_COLUMNS)), dedup_lines(lineitems.select(*LINE_COLUMNS)), customers, products,
                     extra_line_columns=("l_linenumber",))
    return s.withColumnRenamed("l_linenumber", "line_number").select(*MERGED_COLUMNS)


def load_ends(orders: DataFrame, lineitems: DataFrame) -> list[dt.datetime]:
    """Yearly load windows covering both tables (one entry per calendar year)."""
    years = orders.select(F.year("o_loaded_at").alias("y")) \
                  .union(lineitems.select(F.year("l_loaded_at").alias("y"))).distinct()
    ys = sorted(r[0] for r in years.collect() if r[0] is not None)
    return [dt.datetime(y + 1, 1, 1) for y in ys]


def touched_orders(orders: DataFrame, lineitems: DataFrame, start: dt.datetime | None,
                   end: dt.datetime) -> DataFrame:
    """Order keys with a header or line loaded in [start, end)."""
    new_headers = orders.where(in_window("o_loaded_at", start, end)).select(F.col("o_orderkey").alias("k"))
    new_lines = lineitems.where(in_window("l_loaded_at", start, end)).select(F.col("l_orderkey").alias("k"))
    return new_headers.union(new_lines).where(F.col("k").isNotNull()).distinct()


def rebuild_orders(touched: DataFrame, orders: DataFrame, lineitems: DataFrame, customers: DataFrame,
                   products: DataFrame, end: dt.datetime) -> DataFrame:
    """Enriched lines of the touched orders from everything loaded before ``end``."""
    seen_o = orders.where(in_window("o_loaded_at", None, end)) \
                   .join(touched, F.col("o_orderkey") == F.col("k"), "left_semi")
    seen_l = lineitems.where(in_window("l_loaded_at", None, end)) \
                      .join(touched, F.col("l_orderkey") == F.col("k"), "left_semi")
    return current_sales(seen_o, seen_l, customers, products)


def merge_load(stored: DataFrame, orders: DataFrame, lineitems: DataFrame, customers: DataFrame,
               products: DataFrame, start: dt.datetime | None, end: dt.datetime) -> DataFrame:
    """The whole stored table after the load window [start, end)."""
    touched = touched_orders(orders, lineitems, start, end)
    rebuilt = rebuild_orders(touched, orders, lineitems, customers, products, end)
    kept = stored.join(touched, F.col("order_id") == F.col("k"), "left_anti")
    return kept.unionByName(rebuilt)


def merge_load_into(table: SnapshotTable, tables: SourceTables, start: dt.datetime | None,
                    end: dt.datetime, batch_id: str) -> int:
    """Merge one load window into the month-partitioned stored table,
    rewriting only the months that hold a touched order."""
    touched = checkpointed(touched_orders(tables.orders, tables.lineitems, start, end))
    rebuilt = stored(rebuild_orders(touched, tables.orders, tables.lineitems, tables.customers,
                                    tables.products, end), "rebuilt_orders")
    before = table.read().select("order_id", MERGE_LAYOUT) \
                   .join(touched, F.col("order_id") == F.col("k"), "left_semi")
    months = before.select(part_key(MERGE_LAYOUT).alias("p")) \
                   .union(rebuilt.select(part_key(MERGE_LAYOUT).alias("p"))).distinct()
    keys = [r.p for r in months.collect()]  # one per calendar month at most
    kept = table.read_partitions(keys).join(touched, F.col("order_id") == F.col("k"), "left_anti")
    return table.commit_partitions(kept.unionByName(rebuilt), batch_id, keys)


def run_incremental(tables: SourceTables, table: SnapshotTable) -> DataFrame:
    """Merge every load window not yet committed, oldest first."""
    done = set(table.batches())
    orders, lines = tables.orders, tables.lineitems
    start = None
    for end in load_ends(orders, lines):
        batch_id = f"loaded<{end.isoformat()}"
        if batch_id not in done:
            merge_load_into(table, tables, start, end, batch_id)
        start = end
    return table.read()


def incremental_sales_merge(spark: SparkSession, root: str) -> DataFrame:
    """The enriched sales table maintained by load-batch merges."""
    tables = SourceTables(spark, root)
    schema = current_sales(tables.orders, tables.lineitems, tables.customers, tables.products).schema
    table = SnapshotTable(spark, run_dir(spark, "incremental_sales_merge"), schema,
                          partition_by=MERGE_LAYOUT)
    return run_incremental(tables, table)
