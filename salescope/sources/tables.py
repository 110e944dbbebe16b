"""Readers for the source tables.

Tables are Parquet, one folder or file per table under a data location
(``<root>/<name>.parquet``). Reading with the declared schema keeps column
pruning and filter pushdown intact: Catalyst sees a plain Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salescope.sources.schemas import SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one source table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class SourceTables:
    """Lazy access to the source tables of one data location."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @property
    def orders(self) -> DataFrame:
        return self.read("raw_orders")

    @property
    def lineitems(self) -> DataFrame:
        return self.read("raw_lineitems")

    @property
    def customers(self) -> DataFrame:
        return self.read("raw_customers")

    @property
    def products(self) -> DataFrame:
        return self.read("raw_products")

    @property
    def customer_updates(self) -> DataFrame:
        return self.read("customer_updates")

    @property
    def status_events(self) -> DataFrame:
        return self.read("order_status_events")

    @property
    def upload_rows(self) -> DataFrame:
        return self.read("order_upload_rows")
