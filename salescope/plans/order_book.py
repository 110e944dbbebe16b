"""One order book from the order headers and the distributors' uploaded files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.plans.changes import latest_events
from salescope.plans.cleaning import ingest_uploads, latest_orders
from salescope.plans.pipeline import replace_table
from salescope.sources.tables import SourceTables
from salescope.sources.warehouse import Warehouse

COLUMNS = ["order_key", "customer_key", "order_status", "order_date", "total_price"]


def consolidate(orders: DataFrame, events: DataFrame, uploads: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per order key: the latest header with its current status, else the upload (as typed by ``ingest_uploads``)."""
    status = F.when(F.col("_k").isNotNull(), F.col("_s")).otherwise(F.col("o_orderstatus"))
    headers = latest_orders(orders).join(latest_events(orders, events), F.col("o_orderkey") == F.col("_k"), "left").select(
        F.col("o_orderkey").alias("order_key"), F.col("o_custkey").alias("customer_key"), status.alias("order_status"),
        F.col("o_orderdate").alias("order_date"), F.col("o_totalprice").alias("total_price"), F.lit("header").alias("source"))
    others = uploads.join(orders.select(F.col("o_orderkey").alias("order_key")), "order_key", "left_anti").select(*COLUMNS, F.lit("upload").alias("source"))
    known = customers.select(F.col("c_custkey").alias("_known")).distinct()
    book = headers.unionByName(others).join(known, F.col("customer_key") == F.col("_known"), "left")
    return book.select("order_key", "source", "customer_key", F.col("_known").isNotNull().alias("customer_known"),
                       F.nullif(F.upper(F.trim("order_status")), F.lit("")).alias("order_status"), "order_date", "total_price")


def store_order_book(tables: SourceTables, wh: Warehouse) -> DataFrame:
    """Store the order book as a staging table, replacing an earlier copy, and beside it
    the uploaded rows without a readable order key; returns the stored book."""
    wh.create_layers(("staging",))
    uploads, quarantine = ingest_uploads(tables.upload_rows)
    replace_table(wh, quarantine, "staging", "order_uploads_without_key")
    replace_table(wh, consolidate(tables.orders, tables.status_events, uploads, tables.customers), "staging", "order_book")
    return wh.table("staging", "order_book")


def order_book_consolidation(spark: SparkSession, root: str) -> DataFrame:
    """All orders, from headers and uploaded files, cleaned alike."""
    return store_order_book(SourceTables(spark, root), Warehouse.fresh(spark, "order_book"))
