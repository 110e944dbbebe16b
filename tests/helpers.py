"""Helpers shared by the tests: test-data folders and DuckDB views over them.

The folder holding the sf0.001, sf0.01, sf0.1 and odd tables comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os

TABLES = ("raw_orders", "raw_lineitems", "raw_customers", "raw_products",
          "customer_updates", "order_status_events", "order_upload_rows", "supply_costs",
          "list_prices", "promotion_calendar")


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck_for(root: str):
    import duckdb
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con
