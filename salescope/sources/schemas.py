"""Declared schemas of the source tables.

Every reader uses these instead of inferring types, so a malformed file fails
loudly and column types never drift between loads. Money and rates are
``decimal(12,2)``; load and event times are timestamps without time zone.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)

RAW_ORDERS = T.StructType([
    T.StructField("o_orderkey", T.LongType()),
    T.StructField("o_custkey", T.LongType()),
    T.StructField("o_orderstatus", T.StringType()),
    T.StructField("o_totalprice", MONEY),
    T.StructField("o_orderdate", T.DateType()),
    T.StructField("o_orderpriority", T.StringType()),
    T.StructField("o_clerk", T.StringType()),
    T.StructField("o_shippriority", T.IntegerType()),
    T.StructField("o_comment", T.StringType()),
    T.StructField("o_source", T.StringType()),
    T.StructField("o_loaded_at", T.TimestampNTZType()),
])

RAW_LINEITEMS = T.StructType([
    T.StructField("l_orderkey", T.LongType()),
    T.StructField("l_partkey", T.LongType()),
    T.StructField("l_suppkey", T.LongType()),
    T.StructField("l_linenumber", T.IntegerType()),
    T.StructField("l_quantity", MONEY),
    T.StructField("l_extendedprice", MONEY),
    T.StructField("l_discount", MONEY),
    T.StructField("l_tax", MONEY),
    T.StructField("l_returnflag", T.StringType()),
    T.StructField("l_linestatus", T.StringType()),
    T.StructField("l_shipdate", T.DateType()),
    T.StructField("l_commitdate", T.DateType()),
    T.StructField("l_receiptdate", T.DateType()),
    T.StructField("l_shipinstruct", T.StringType()),
    T.StructField("l_shipmode", T.StringType()),
    T.StructField("l_comment", T.StringType()),
    T.StructField("l_loaded_at", T.TimestampNTZType()),
])

RAW_CUSTOMERS = T.StructType([
    T.StructField("c_custkey", T.LongType()),
    T.StructField("c_name", T.StringType()),
    T.StructField("c_address", T.StringType()),
    T.StructField("c_nationkey", T.IntegerType()),
    T.StructField("c_phone", T.StringType()),
    T.StructField("c_acctbal", MONEY),
    T.StructField("c_mktsegment", T.StringType()),
    T.StructField("c_comment", T.StringType()),
    T.StructField("c_loaded_at", T.TimestampNTZType()),
])

RAW_PRODUCTS = T.StructType([
    T.StructField("p_partkey", T.LongType()),
    T.StructField("p_name", T.StringType()),
    T.StructField("p_mfgr", T.StringType()),
    T.StructField("p_brand", T.StringType()),
    T.StructField("p_type", T.StringType()),
    T.StructField("p_size", T.IntegerType()),
    T.StructField("p_container", T.StringType()),
    T.StructField("p_retailprice", MONEY),
    T.StructField("p_comment", T.StringType()),
])

CUSTOMER_UPDATES = T.StructType([
    T.StructField("update_id", T.LongType()),
    T.StructField("c_custkey", T.LongType()),
    T.StructField("op", T.StringType()),
    T.StructField("c_name", T.StringType()),
    T.StructField("c_nationkey", T.IntegerType()),
    T.StructField("c_acctbal", MONEY),
    T.StructField("c_mktsegment", T.StringType()),
    T.StructField("changed_at", T.TimestampNTZType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

ORDER_STATUS_EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("o_orderkey", T.LongType()),
    T.StructField("new_status", T.StringType()),
    T.StructField("event_time", T.TimestampNTZType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("source_system", T.StringType()),
])

# Distributor uploads arrive as text: every field is a string as typed.
ORDER_UPLOAD_ROWS = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("order_ref", T.StringType()),
    T.StructField("customer_ref", T.StringType()),
    T.StructField("status_text", T.StringType()),
    T.StructField("total_price_text", T.StringType()),
    T.StructField("order_date_text", T.StringType()),
    T.StructField("priority_text", T.StringType()),
    T.StructField("comment_text", T.StringType()),
])

SUPPLY_COSTS = T.StructType([
    T.StructField("p_partkey", T.LongType()), T.StructField("s_suppkey", T.LongType()),
    T.StructField("supply_cost", T.DecimalType(12, 2))])

LIST_PRICES = T.StructType([
    T.StructField("p_partkey", T.LongType()), T.StructField("valid_from", T.DateType()),
    T.StructField("list_price", T.DecimalType(12, 2))])

PROMOTION_CALENDAR = T.StructType([
    T.StructField("campaign_id", T.LongType()), T.StructField("campaign_name", T.StringType()),
    T.StructField("p_partkey", T.LongType()), T.StructField("p_type", T.StringType()),
    T.StructField("start_date", T.DateType()), T.StructField("end_date", T.DateType()),
    T.StructField("planned_rate", T.DecimalType(12, 2))])

SCHEMAS = {
    "list_prices": LIST_PRICES,
    "promotion_calendar": PROMOTION_CALENDAR,
    "supply_costs": SUPPLY_COSTS,
    "raw_orders": RAW_ORDERS,
    "raw_lineitems": RAW_LINEITEMS,
    "raw_customers": RAW_CUSTOMERS,
    "raw_products": RAW_PRODUCTS,
    "customer_updates": CUSTOMER_UPDATES,
    "order_status_events": ORDER_STATUS_EVENTS,
    "order_upload_rows": ORDER_UPLOAD_ROWS,
}
