"""Deduplication operators.

All of them are hash aggregations, so duplicates collapse map-side before the
shuffle and a key holding a large share of rows never reaches one task whole
(unlike a ``row_number`` window partitioned by the key).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` columns.

    Ties on ``order`` fall to the remaining columns, compared in order, so the
    pick is deterministic. ``max`` over a struct is a partial aggregate.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    best = F.max(F.struct(*[F.col(c) for c in order + rest])).alias("_best")
    picked = df.groupBy(*keys).agg(best)
    return picked.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in order + rest]) \
                 .select(*df.columns)


def exact_dedup(df: DataFrame) -> DataFrame:
    """One copy of each distinct row, comparing every column with nulls equal."""
    return df.distinct()


def key_versions(df: DataFrame, keys: list[str]) -> DataFrame:
    """Per key: number of rows and number of distinct rows (nulls equal).

    Distinct rows are counted by grouping on all columns first, then on the
    key, instead of a distinct aggregate over a struct.
    """
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return per_row.groupBy(*keys).agg(F.sum("_n").alias("cnt"),
                                      F.count(F.lit(1)).alias("distinct_versions"))
