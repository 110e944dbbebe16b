"""Helpers shared by the corpus operators: reading, storing and skew-proof lookups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.session import run_dir

# White space and words as all text operators understand them.
SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"

ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# A key with at least this share of the rows is joined by broadcast; at most 1 / HOT_SHARE keys can have it.
HOT_SHARE = 0.001


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def text_or_empty(column: str | Column) -> Column:
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


def ascii_lower(column: Column) -> Column:
    """Lower-case A-Z only, so that the length and all other letters stay."""
    return F.translate(column, ASCII_UPPER, ASCII_UPPER.lower())


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to the shared folder of the cluster and read back.

    Later steps then read what was computed, also after an executor is lost.
    """
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_with_hot_keys(rows: DataFrame, lookup: DataFrame, key: str, weight: str, total: int) -> DataFrame:
    """Inner join of ``rows`` to ``lookup`` (one row a ``key``), balanced under any skew.

    ``weight`` says how many of the ``total`` rows have the key. Keys with a
    share of ``HOT_SHARE`` or more, of which there are at most 1 / HOT_SHARE,
    are broadcast, so their rows stay where they are; the others are shuffled.
    """
    is_hot = F.col(weight) >= F.lit(HOT_SHARE * total)
    hot, cold = F.broadcast(lookup.where(is_hot)), lookup.where(~is_hot)
    return rows.join(hot, key).unionByName(rows.join(hot.select(key), key, "left_anti").join(cold, key))
