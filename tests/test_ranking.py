"""Distributed positions, tiles, running totals and successors against brute force."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from salescope.operators.ranking import (tile_of, with_group_position, with_next, with_position,
                                         with_running_total, with_tile)


def _ntile(n, k):
    """Brute-force ntile numbering of positions 0..n-1."""
    q, r = divmod(n, k)
    out = []
    for t in range(k):
        out += [t + 1] * (q + 1 if t < r else q)
    return out


@pytest.mark.parametrize("n", [1, 3, 6, 7, 50, 1997])
def test_tiles_match_ntile(spark, n):
    rng = random.Random(n)
    rows = [(i, rng.choice([None, 1, 2, 2, 3, 5, 8])) for i in range(n)]
    df = spark.createDataFrame(rows, "id long, v int")
    order = [F.col("v").desc_nulls_last(), F.col("id").asc()]
    got = {r.id: r.t for r in with_tile(df, order, 4, "t", partitions=5).collect()}
    ranked = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))
    expect = dict(zip([r[0] for r in ranked], _ntile(n, 4)))
    assert got == expect


def test_tile_formula_small_counts(spark):
    for n in range(1, 12):
        df = spark.range(1, n + 1).withColumn("t", tile_of(F.col("id"), F.lit(n), 4))
        assert [r.t for r in df.orderBy("id").collect()] == _ntile(n, 4)


def test_positions_empty_and_total(spark):
    empty = spark.createDataFrame([], "id long")
    assert with_position(empty, [F.col("id")], total="n").count() == 0
    df = spark.range(0, 100).withColumn("v", F.col("id") % 7)
    out = with_position(df, [F.col("v"), F.col("id")], total="n", partitions=6).collect()
    assert sorted(r.position for r in out) == list(range(1, 101))
    assert {r.n for r in out} == {100}
    by_pos = sorted(out, key=lambda r: r.position)
    assert [(r.v, r.id) for r in by_pos] == sorted((r.v, r.id) for r in out)


def test_group_positions_with_hot_and_null_group(spark):
    rng = random.Random(3)
    rows = []
    for i in range(600):
        g = "hot" if i % 3 == 0 else rng.choice(["a", "b", None])
        rows.append((i, g, rng.randint(0, 50)))
    df = spark.createDataFrame(rows, "id long, g string, v int")
    out = with_group_position(df, ["g"], [F.col("v"), F.col("id")], name="p", size="s", partitions=7).collect()
    groups = {}
    for i, g, v in rows:
        groups.setdefault(g, []).append((v, i))
    expect = {}
    for g, items in groups.items():
        for pos, (_, i) in enumerate(sorted(items), start=1):
            expect[i] = (pos, len(items))
    assert {r.id: (r.p, r.s) for r in out} == expect


def test_running_total(spark):
    rng = random.Random(5)
    rows = [(i, rng.randint(-5, 100)) for i in range(300)]
    df = spark.createDataFrame(rows, "id long, v long")
    out = with_running_total(df, [F.col("v").desc(), F.col("id")], "v", "cum", grand_total="g",
                             partitions=4).collect()
    ranked = sorted(rows, key=lambda r: (-r[1], r[0]))
    cum, expect = 0, {}
    for pos, (i, v) in enumerate(ranked, start=1):
        cum += v
        expect[i] = (pos, cum)
    assert {r.id: (r.position, r.cum) for r in out} == expect
    assert {r.g for r in out} == {sum(v for _, v in rows)}


def test_next_row_within_group(spark):
    rows = [(1, "a", 1), (2, "a", 3), (3, "a", 2), (4, "b", 1), (5, None, 4), (6, None, 1)]
    df = spark.createDataFrame(rows, "id long, g string, t int")
    out = with_next(df, ["g"], [F.col("t")], ["t"], prefix="n_", partitions=3).collect()
    assert {r.id: r.n_t for r in out} == {1: 2, 3: 3, 2: None, 4: None, 6: 4, 5: None}
