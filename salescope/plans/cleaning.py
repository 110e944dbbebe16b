"""Cleaning jobs: deduplicate, fill, quarantine and type the raw inputs.

Each job has a pure DataFrame function and a job that also writes its output
table(s), as a load process would, and returns what was written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.functions import parsing
from salescope.operators.dedup import exact_dedup, latest_per_key
from salescope.session import run_dir
from salescope.sources.tables import SourceTables


def latest_orders(orders: DataFrame) -> DataFrame:
    """One header per order key: the most recently loaded version."""
    return latest_per_key(orders, ["o_orderkey"], ["o_loaded_at"])


# Required header columns and the defaults filled into optional ones.
REQUIRED_ORDER_COLUMNS = ("o_orderkey", "o_custkey", "o_orderdate")
ORDER_DEFAULTS = {"o_orderstatus": "UNKNOWN", "o_comment": ""}


def handle_nulls(df: DataFrame, required=REQUIRED_ORDER_COLUMNS, defaults=None) -> DataFrame:
    """Drop rows missing a required column; fill defaults into the others."""
    defaults = ORDER_DEFAULTS if defaults is None else defaults
    kept = df.dropna(how="any", subset=list(required))
    return kept.select(*[F.coalesce(F.col(c), F.lit(defaults[c])).alias(c) if c in defaults
                         else F.col(c) for c in df.columns])


def dedup_lines(lineitems: DataFrame) -> DataFrame:
    """One copy of each distinct line row."""
    return exact_dedup(lineitems)


# Line validation rules, checked in order; a line takes the first it fails.
LINE_RULE_NAMES = ("missing product", "missing quantity", "non-positive quantity", "missing price",
                   "non-positive price", "missing discount", "discount out of range")


def line_rules() -> list[tuple[str, Column]]:
    """(rule name, failure condition) pairs, in checking order."""
    failures = [
        F.col("l_partkey").isNull(),
        F.col("l_quantity").isNull(),
        F.col("l_quantity") <= 0,
        F.col("l_extendedprice").isNull(),
        F.col("l_extendedprice") <= 0,
        F.col("l_discount").isNull(),
        (F.col("l_discount") < 0) | (F.col("l_discount") > 1),
    ]
    return list(zip(LINE_RULE_NAMES, failures))


def first_failed_rule(rules=None) -> Column:
    rules = line_rules() if rules is None else rules
    expr = None
    for label, failed in rules:
        expr = F.when(failed, label) if expr is None else expr.when(failed, label)
    return expr


def split_invalid_lines(lineitems: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid lines, quarantined lines with ``reason``); together exactly the input."""
    tagged = lineitems.withColumn("reason", first_failed_rule())
    valid = tagged.where(F.col("reason").isNull()).drop("reason")
    bad = tagged.where(F.col("reason").isNotNull())
    return valid, bad


UPLOAD_COLUMNS = ["order_key", "customer_key", "order_status", "total_price", "order_date",
                  "priority", "file_name", "line_no"]


def parse_uploads(rows: DataFrame) -> DataFrame:
    """Type the uploaded text: trim, convert, read mixed date formats."""
    status = F.upper(parsing.clean_text("status_text"))
    return rows.select(
        parsing.parse_long("order_ref").alias("order_key"),
        parsing.parse_long("customer_ref").alias("customer_key"),
        status.alias("order_status"),
        parsing.parse_money("total_price_text").alias("total_price"),
        parsing.parse_date("order_date_text").alias("order_date"),
        F.trim(F.col("priority_text")).alias("priority"),
        "file_name", "line_no",
    )


def ingest_uploads(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed orders, last delivery per key; quarantined rows without a key)."""
    typed = parse_uploads(rows)
    quarantine = typed.where(F.col("order_key").isNull()).select("file_name", "line_no")
    keyed = typed.where(F.col("order_key").isNotNull())
    latest = latest_per_key(keyed, ["order_key"], ["file_name", "line_no"])
    return latest.select(*UPLOAD_COLUMNS), quarantine


def _write_and_read(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Jobs over a data location; each writes its table(s) to a fresh folder.

def orders_latest_version(spark: SparkSession, root: str) -> DataFrame:
    """Latest loaded version of each order header, written to a table."""
    out = run_dir(spark, "orders_latest_version")
    return _write_and_read(latest_orders(SourceTables(spark, root).orders), f"{out}/orders")


def order_null_handling(spark: SparkSession, root: str) -> DataFrame:
    """Headers with required fields present and defaults filled."""
    return handle_nulls(SourceTables(spark, root).orders)


def lineitem_exact_dedup(spark: SparkSession, root: str) -> DataFrame:
    """One copy of each line row, written to a table."""
    out = run_dir(spark, "lineitem_exact_dedup")
    return _write_and_read(dedup_lines(SourceTables(spark, root).lineitems), f"{out}/lineitems")


def invalid_line_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Write valid lines and quarantined lines to two tables; return the quarantine."""
    out = run_dir(spark, "invalid_line_quarantine")
    valid, bad = split_invalid_lines(SourceTables(spark, root).lineitems)
    valid.write.mode("errorifexists").parquet(f"{out}/valid_lines")
    return _write_and_read(bad, f"{out}/quarantine")


def upload_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Typed distributor orders (last delivery per key); quarantine written aside."""
    out = run_dir(spark, "upload_ingest")
    orders, quarantine = ingest_uploads(SourceTables(spark, root).upload_rows)
    quarantine.write.mode("errorifexists").parquet(f"{out}/quarantine")
    return _write_and_read(orders, f"{out}/orders")
