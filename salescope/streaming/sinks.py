"""Exactly-once sinks for ``foreachBatch``.

A micro-batch may be replayed after a failure (same batch id, same rows).
Each sink records the batch id with the version it commits, so a replayed
batch is recognised and skipped; the merge itself is keyed, so even a
recomputed batch gives the same table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.operators.snapshots import SnapshotTable, part_key
from salescope.session import checkpointed


def batch_label(batch_id: int) -> str:
    return f"epoch-{batch_id}"


def replace_keys(stored: DataFrame, updates: DataFrame, keys: list[str]) -> DataFrame:
    """``stored`` with every row whose key appears in ``updates`` replaced
    (keys compare with nulls equal)."""
    renamed = updates.select(*[F.col(k).alias(f"_u_{k}") for k in keys]).distinct()
    cond = [F.col(k).eqNullSafe(F.col(f"_u_{k}")) for k in keys]
    kept = stored.join(renamed, cond, "left_anti")
    return kept.unionByName(updates.select(*stored.columns))


def upsert_sink(table: SnapshotTable, keys: list[str]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that upserts each batch's rows by ``keys``.

    On a partitioned table (partition value derived from the key), only the
    partitions the batch touches are read and rewritten.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        label = batch_label(batch_id)
        if label in table.batches():
            return
        # the batch is read more than once below: store it once
        batch = checkpointed(batch)
        if table.partition_by is None:
            table.commit(replace_keys(table.read(), batch, keys), label)
            return
        parts = [r.p for r in batch.select(part_key(table.partition_by).alias("p")).distinct().collect()]
        merged = replace_keys(table.read_partitions(parts), batch, keys)
        table.commit_partitions(merged, label, parts)
    return write


def merge_sink(table: SnapshotTable, merge: Callable[[DataFrame, DataFrame], DataFrame]
               ) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that commits ``merge(stored, batch)``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        label = batch_label(batch_id)
        if label in table.batches():
            return
        table.commit(merge(table.read(), batch), label)
    return write
