"""Exact duplicates by an extendible-hash index on shared files.

The 64-bit key of a normalised text picks its bucket: the leading bits index a
directory, which doubles until no bucket is overfull. One task owns each
bucket, that is one range of keys. It reads its texts in key order, chains
texts that share a key, and compares their bytes, so a hash collision never
joins two texts. Copies that meet in one Arrow batch are folded before the
shuffle, so a group with a third of all rows reaches its owner as few rows.

Null texts count as empty; empty texts are equal to each other. In a group of
equal texts the row with the smallest id stays, so ties cannot occur.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.llm.common import SPACE, join_with_hot_keys, stored, text_or_empty

# Text bytes that a bucket may hold before it is split.
BUCKET_BYTES = 16 << 20
# The directory doubles at most so often; owners stream their rows, so larger buckets take longer but no more memory.
MAX_DEPTH = 16

ENTRY = "doc_id long, key long, text_sha256 string, bytes long, text binary, keep_id long, copies long"
INDEX = "text_sha256 string, keep_id long, group_size long"


def _fold_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Within each batch only the first of equal texts keeps its text, with the count and smallest id of all."""
    for batch in batches:
        ids, keys, texts = batch["doc_id"].to_pylist(), batch["key"].to_pylist(), batch["text"]
        keep, copies, leads = list(ids), [1] * len(ids), np.ones(len(ids), bool)
        chains: dict[int, list[int]] = {}
        for row, key in enumerate(keys):
            chain = chains.setdefault(key, [])
            first = next((r for r in chain if texts[r].equals(texts[row])), None)
            if first is None:
                chain.append(row)
            else:
                keep[first], copies[first], leads[row] = min(keep[first], keep[row]), copies[first] + 1, False
        lead = pa.array(leads)
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["key"], batch["text_sha256"], batch["bytes"],
             pc.if_else(lead, texts, pa.scalar(None, texts.type)),
             pa.array(keep, pa.int64()), pa.array(copies, pa.int64())],
            ["doc_id", "key", "text_sha256", "bytes", "text", "keep_id", "copies"])


def directory(loads: dict[int, int], capacity: int, max_depth: int = MAX_DEPTH) -> list[int]:
    """The bucket of each of the ``2 ** max_depth`` leading bit patterns.

    ``loads`` has the bytes by pattern. From one bucket on, each overfull
    bucket is split by its next bit. Buckets are numbered in key order.
    """
    ends = np.zeros((1 << max_depth) + 1, np.int64)
    for slot, load in loads.items():
        ends[slot + 1] = load
    ends = ends.cumsum()
    buckets, open_ = [], [(0, 1 << max_depth)]
    while open_:
        low, high = open_.pop()
        if ends[high] - ends[low] > capacity and high - low > 1:
            middle = (low + high) // 2
            open_ += [(middle, high), (low, middle)]
        else:
            buckets += [buckets[-1] + 1 if buckets else 0] * (high - low)
    return buckets


def _own_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows in key order, one index row for each different text."""
    key, chain = None, []

    def rows(done: list[list]) -> pa.RecordBatch:
        columns = list(zip(*(entry[1:] for entry in done), strict=True)) or [[], [], []]
        return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.string()), pa.array(columns[1], pa.int64()),
                                           pa.array(columns[2], pa.int64())], ["text_sha256", "keep_id", "group_size"])

    for batch in batches:
        done, texts = [], batch["text"]
        for row, (k, sha, keep, copies) in enumerate(zip(*(batch[c].to_pylist() for c in (
                "key", "text_sha256", "keep_id", "copies")), strict=True)):
            if k != key:
                done += chain
                key, chain = k, []
            same = next((entry for entry in chain if entry[0].equals(texts[row])), None)
            if same is None:
                chain.append([texts[row], sha, keep, copies])
            else:
                same[2], same[3] = min(same[2], keep), same[3] + copies
        yield rows(done)
    yield rows(chain)


def exact_duplicates(docs: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """The group of equal texts of each row of ``docs`` (doc_id, text).

    Texts are equal when identical after each run of white space is replaced
    by one space. Returns doc_id, keep_id (the row that stays), group_size,
    kept and text_sha256 (of the normalised text).
    """
    text = F.regexp_replace(text_or_empty("text"), SPACE, " ")
    keyed = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), text.cast("binary").alias("text")).select(
        "doc_id", F.xxhash64("text").alias("key"), F.sha2("text", 256).alias("text_sha256"),
        F.octet_length("text").cast("long").alias("bytes"), "text")
    entries = stored(keyed.mapInArrow(_fold_copies, ENTRY), "exact_index/entries")

    spark, texts = docs.sparkSession, entries.where("text is not null")
    slot = F.shiftrightunsigned("key", 64 - MAX_DEPTH).cast("int")
    loads = texts.groupBy(slot.alias("slot")).agg(F.sum("bytes")).collect()  # at most 2 ** MAX_DEPTH rows
    buckets = directory(dict(map(tuple, loads)), bucket_bytes)
    slots = spark.createDataFrame(list(enumerate(buckets)), "slot int, bucket int")
    index = stored(
        texts.withColumn("slot", slot).join(F.broadcast(slots), "slot")
        .repartitionById(buckets[-1] + 1, F.col("bucket")).sortWithinPartitions("key")
        .select("key", "text_sha256", "text", "keep_id", "copies").mapInArrow(_own_bucket, INDEX), "exact_index/index")

    members = entries.select("doc_id", "text_sha256")
    return join_with_hot_keys(members, index, "text_sha256", "group_size", members.count()).select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256")
