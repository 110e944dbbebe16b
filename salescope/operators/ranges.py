"""Sums over ranges of days without copying a day's rows into each range."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def range_totals(daily: DataFrame, ranges: DataFrame, key: str, day: str, amounts: list[str]) -> DataFrame:
    """``ranges`` with the sum of each of ``amounts`` from their first to their last day.

    ``daily`` has a row for each ``key`` and ``day``; ``ranges`` has ``key``, first,
    last and others, and no row twice. Each end of a range takes the running total of its key,
    and a range's sum is the difference of the two. So the work grows
    with days plus ranges, however many of them overlap. Ranges without rows get 0.
    """
    ends = F.array(F.struct(F.date_sub("first", 1).alias(day), F.lit(-1).alias("sign")), F.struct(F.col("last").alias(day), F.lit(1).alias("sign")))
    points = ranges.select(F.struct(*ranges.columns).alias("range"), key, F.explode(ends).alias("end")).select("range", key, "end.*")
    rows = daily.where(F.col(day).isNotNull()).select(key, day, *amounts).unionByName(points, allowMissingColumns=True)
    until = Window.partitionBy(key).orderBy(day).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    totals = rows.select("range", "sign", *(F.sum(a).over(until).alias(a) for a in amounts)).where("sign is not null")
    signed = (F.sum(F.when(F.col("sign") > 0, F.col(a)).otherwise(-F.col(a))) for a in amounts)
    return totals.groupBy("range").agg(*(F.coalesce(s, F.lit(0)).alias(a) for s, a in zip(signed, amounts, strict=True))).select("range.*", *amounts)
