"""Connected components of links, by rounds of joins in which no task sees a whole component."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.llm.common import join_with_hot_keys, stored


def _towards_least(edges: DataFrame) -> DataFrame:
    """``edges`` (a, b) with both ends of each led to the least of ``a`` and its neighbours."""
    least = edges.groupBy("a").agg(F.least("a", F.min("b")).alias("least"), F.count(F.lit(1)).alias("edges"))
    ends = join_with_hot_keys(edges, least, "a", "edges", edges.count()).select(F.explode(F.array("a", "b")).alias("end"), "least")
    return stored(ends.select(F.greatest("end", "least").alias("a"), F.least("end", "least").alias("b")).where("a != b").distinct(), "components")


def components(links: DataFrame) -> DataFrame:
    """id and component (the smallest id reachable) of each id in ``links`` (a, b)."""
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "components")
    while True:
        # Done when every id has one edge, to an id that has none.
        roots = edges.select(F.col("b").alias("a")).distinct()
        if edges.groupBy("a").count().where("count > 1").isEmpty() and edges.join(roots, "a", "left_semi").isEmpty():
            return edges.toDF("id", "component").unionByName(roots.select(F.col("a").alias("id"), F.col("a").alias("component")))
        edges = _towards_least(edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))))
