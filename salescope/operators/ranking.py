"""Positions, tiles and running totals in a total order, without a single-task window.

A window with no ``partitionBy`` (``row_number``, ``ntile``, a running sum)
moves every row into one task. These operators instead range-partition the
rows on the sort key, sort each partition, and checkpoint the result to the
shared checkpoint folder. Each row then knows its partition and its index
inside it; a small table of per-partition counts (one row per partition, so
its size is bounded by the partition count) gives every partition its offset.
The checkpoint fixes the partition contents, so a lost executor cannot
reshuffle rows between the counting job and the numbering job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescope.session import checkpointed, shared_dir

_PID = "_rank_pid"
_MID = "_rank_mid"
# Largest per-group table (one row per group) that is broadcast.
BROADCAST_GROUPS = 100_000


def _sorted_checkpoint(df: DataFrame, order: list[Column], partitions: int | None) -> DataFrame:
    shared_dir(df.sparkSession)
    # Without an explicit count, adaptive execution may merge neighbouring
    # range partitions (which keeps the order) to a sensible size.
    ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    ranged = ranged.sortWithinPartitions(*order)
    tagged = ranged.withColumn(_PID, F.spark_partition_id()) \
                   .withColumn(_MID, F.monotonically_increasing_id())
    return tagged.checkpoint(eager=True)


def _offsets(ck: DataFrame, value: str | None = None) -> DataFrame:
    """Per-partition row offsets (and value offsets) from a bounded count table."""
    aggs = [F.count(F.lit(1)).alias("_cnt")]
    if value is not None:
        aggs.append(F.sum(value).alias("_vsum"))
    counts = ck.groupBy(_PID).agg(*aggs)
    w = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(1))
    out = counts.withColumn("_offset", F.coalesce(F.sum("_cnt").over(w), F.lit(0))) \
                .withColumn("_total", F.sum("_cnt").over(everything))
    if value is not None:
        out = out.withColumn("_voffset", F.sum("_vsum").over(w)) \
                 .withColumn("_vtotal", F.sum("_vsum").over(everything))
    return out.drop("_cnt", "_vsum")


def with_position(df: DataFrame, order: list[Column], name: str = "position",
                  total: str | None = None, partitions: int | None = None) -> DataFrame:
    """Add the 1-based position of each row in ``order``.

    ``order`` must be a total order (break ties on a unique key). With
    ``total`` set, the number of rows is added under that name too.
    """
    ck = _sorted_checkpoint(df, order, partitions)
    offsets = F.broadcast(_offsets(ck))  # one row per partition
    local_index = F.col(_MID) - F.shiftleft(F.col(_PID).cast("bigint"), 33)
    out = ck.join(offsets, _PID).withColumn(name, F.col("_offset") + local_index + 1)
    if total:
        out = out.withColumn(total, F.col("_total"))
    return out.drop(_PID, _MID, "_offset", "_total")


def tile_of(position: Column, n: Column, k: int) -> Column:
    """Tile 1..k of a 1-based position among ``n`` rows, as ``ntile(k)`` numbers it.

    Tiles are consecutive, sizes differ by at most one, larger tiles first.
    """
    i = position - 1
    q = F.floor(n / k).cast("bigint")
    r = (n - q * k).cast("bigint")
    big = r * (q + 1)
    first = F.floor(i / (q + 1)) + 1
    rest = r + F.floor((i - big) / F.greatest(q, F.lit(1))) + 1
    return F.when(i < big, first).otherwise(rest).cast("int")


def with_tile(df: DataFrame, order: list[Column], k: int, name: str,
              partitions: int | None = None) -> DataFrame:
    """Add ``ntile(k)`` over the whole table in ``order``, computed distributed."""
    pos = with_position(df, order, "_tile_pos", total="_tile_n", partitions=partitions)
    return pos.withColumn(name, tile_of(F.col("_tile_pos"), F.col("_tile_n"), k)) \
              .drop("_tile_pos", "_tile_n")


def with_running_total(df: DataFrame, order: list[Column], value: str, name: str,
                       position: str = "position", grand_total: str | None = None,
                       partitions: int | None = None) -> DataFrame:
    """Add a running sum of ``value`` in ``order`` plus the 1-based position.

    The per-partition sums give each partition its starting value; inside a
    partition the running sum is a window over that partition only.
    """
    ck = _sorted_checkpoint(df, order, partitions)
    offsets = F.broadcast(_offsets(ck, value))  # one row per partition
    local_index = F.col(_MID) - F.shiftleft(F.col(_PID).cast("bigint"), 33)
    within = Window.partitionBy(_PID).orderBy(_MID) \
                   .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = (ck.join(offsets, _PID)
             .withColumn(position, F.col("_offset") + local_index + 1)
             .withColumn(name, F.coalesce(F.col("_voffset"), F.lit(0)) + F.sum(value).over(within)))
    if grand_total:
        out = out.withColumn(grand_total, F.col("_vtotal"))
    return out.drop(_PID, _MID, "_offset", "_total", "_voffset", "_vtotal")


def with_group_position(df: DataFrame, group: list[str], order: list[Column],
                        name: str = "position", size: str | None = None,
                        partitions: int | None = None) -> DataFrame:
    """Add the 1-based position of each row inside its group.

    Rows are numbered globally in ``(group, order)``; a group's first global
    position (one row per group) turns global positions into group ones, so a
    group holding a third of all rows is still spread over many tasks.
    """
    keyed = [F.col(g).asc_nulls_last() for g in group] + list(order)
    pos = with_position(df, keyed, "_gpos", partitions=partitions)
    renamed = {g: f"_gkey{i}" for i, g in enumerate(group)}
    firsts = pos.groupBy(*[F.col(g).alias(renamed[g]) for g in group]) \
                .agg(F.min("_gpos").alias("_gfirst"), F.count(F.lit(1)).alias("_gsize"))
    # One row per group. A join on the group key would send a large group to
    # one task, so the group table is broadcast when its counted size allows;
    # beyond that, adaptive execution splits the skewed join partitions.
    firsts = checkpointed(firsts)
    if firsts.count() <= BROADCAST_GROUPS:
        firsts = F.broadcast(firsts)
    cond = [F.col(g).eqNullSafe(F.col(renamed[g])) for g in group]
    out = pos.join(firsts, cond).drop(*renamed.values())
    out = out.withColumn(name, F.col("_gpos") - F.col("_gfirst") + 1)
    if size:
        out = out.withColumn(size, F.col("_gsize"))
    return out.drop("_gpos", "_gfirst", "_gsize")


def with_next(df: DataFrame, group: list[str], order: list[Column], columns: list[str],
              prefix: str = "next_", partitions: int | None = None) -> DataFrame:
    """Attach the following row's ``columns`` inside each group (null on the last row).

    Rows are numbered globally in ``(group, order)`` and joined to their
    successor on position, an equi-join on a unique key, so a group holding a
    large share of rows is spread like any other (no per-group window).
    """
    keyed = [F.col(g).asc_nulls_last() for g in group] + list(order)
    pos = with_position(df, keyed, "_npos", partitions=partitions)
    nxt = pos.select((F.col("_npos") - 1).alias("_nprev"),
                     *[F.col(g).alias(f"_ng{i}") for i, g in enumerate(group)],
                     *[F.col(c).alias(prefix + c) for c in columns])
    cond = [F.col("_npos") == F.col("_nprev")] + \
           [F.col(g).eqNullSafe(F.col(f"_ng{i}")) for i, g in enumerate(group)]
    out = pos.join(nxt, cond, "left")
    return out.drop("_npos", "_nprev", *[f"_ng{i}" for i in range(len(group))])
