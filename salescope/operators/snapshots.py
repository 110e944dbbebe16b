"""Versioned Parquet tables for merge-style jobs on plain Parquet.

Without a table format that supports MERGE, a merge is done as: read the
current version, compute the merged rows with ordinary DataFrame joins, write
them to a new folder, then record the new version in a small commit log. The
commit log is the only thing readers trust, so a job that stops half-way
leaves an unreferenced folder and the previous version stays current; the
next run resumes after the last committed batch. Each commit names the batch
it applied, which makes reruns detectable and merges idempotent.

A table may be partitioned on one date or integer column. Each version is
then a manifest (one row per partition value, pointing at a folder), and a
commit may replace only some partitions: the untouched folders of the
previous version are reused, so a batch that touches a few months rewrites
a few months, not the whole table.

Every version is read back from files, so a chain of merges never grows a
long lineage.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMIT_SCHEMA = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("batch", T.StringType()),
    T.StructField("committed_at", T.TimestampNTZType()),
])
MANIFEST_SCHEMA = T.StructType([
    T.StructField("part", T.StringType()),
    T.StructField("path", T.StringType()),
])
NULL_PART = "null"
_PART = "_snapshot_part"


def part_key(col) -> F.Column:
    """The manifest key of a partition value: its text, or ``null``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.cast("string"), F.lit(NULL_PART))


class SnapshotTable:
    """A table whose versions are Parquet folders listed in a commit log."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType,
                 partition_by: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.partition_by = partition_by
        self._known: list | None = None
        self._manifests: dict[int, dict[str, str]] = {}

    @property
    def _log(self) -> str:
        return f"{self.root}/_commits"

    def commits(self) -> list:
        """All commit records, oldest first (a small table: one row per batch).

        The log is read once per instance and then kept up to date by this
        instance's own commits (one writer per table).
        """
        if self._known is None:
            try:
                log = self.spark.read.schema(COMMIT_SCHEMA).parquet(self._log)
                self._known = sorted(log.collect(), key=lambda r: r.version)
            except AnalysisException:
                self._known = []
        return list(self._known)

    def latest(self):
        c = self.commits()
        return c[-1] if c else None

    def batches(self) -> list[str]:
        return [r.batch for r in self.commits()]

    def manifest(self) -> dict[str, str]:
        """Partition key -> folder of the current version (partitioned tables;
        one row per partition value, so collecting it is bounded)."""
        head = self.latest()
        if head is None:
            return {}
        if head.version not in self._manifests:
            rows = self.spark.read.schema(MANIFEST_SCHEMA).parquet(head.path).collect()
            self._manifests[head.version] = {r.part: r.path for r in rows}
        return dict(self._manifests[head.version])

    def _read_paths(self, paths: list[str]) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def read(self) -> DataFrame:
        """The current version, or an empty table before the first commit."""
        head = self.latest()
        if head is None:
            return self.spark.createDataFrame([], self.schema)
        if self.partition_by is None:
            return self.spark.read.schema(self.schema).parquet(head.path)
        return self._read_paths(sorted(self.manifest().values()))

    def read_partitions(self, keys) -> DataFrame:
        """Only the given partitions of the current version."""
        m = self.manifest()
        return self._read_paths(sorted(m[k] for k in keys if k in m))

    def _aligned(self, df: DataFrame) -> DataFrame:
        return df.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields])

    def _record(self, version: int, path: str, batch: str) -> None:
        row = (version, path, batch, dt.datetime.now().replace(microsecond=0))
        self.spark.createDataFrame([row], COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(self._log)
        self._known = self.commits() + [Row(**dict(zip(COMMIT_SCHEMA.names, row)))]

    def _next(self) -> tuple[int, str]:
        head = self.latest()
        version = 1 if head is None else head.version + 1
        return version, f"{self.root}/data/v{version:06d}-{uuid.uuid4().hex[:8]}"

    def _write_parts(self, df: DataFrame, folder: str) -> dict[str, str]:
        """Write ``df`` partitioned by its partition key; returns key -> folder.

        Partition values are dates or integers, so their text is a safe
        folder name; the value stays inside the data files as well.
        """
        keyed = self._aligned(df).withColumn(_PART, part_key(self.partition_by))
        # few files per partition; adaptive execution splits a large partition
        keyed.hint("rebalance", _PART).write.mode("errorifexists").partitionBy(_PART).parquet(folder)
        # the folder names hold the keys; read them back as text (an empty
        # write leaves no data files, hence no keys)
        try:
            found = self.spark.read.schema(T.StructType([T.StructField(_PART, T.StringType())])) \
                .parquet(folder).select(_PART).distinct().collect()
        except AnalysisException:
            found = []
        return {r[0]: f"{folder}/{_PART}={r[0]}" for r in found}

    def _commit_manifest(self, entries: dict[str, str], version: int, folder: str, batch: str) -> int:
        manifest = f"{folder}/_manifest"
        self.spark.createDataFrame(sorted(entries.items()), MANIFEST_SCHEMA) \
            .coalesce(1).write.mode("errorifexists").parquet(manifest)
        self._record(version, manifest, batch)
        self._manifests[version] = dict(entries)
        return version

    def commit(self, df: DataFrame, batch: str) -> int:
        """Write ``df`` as the whole next version and record it under ``batch``."""
        version, folder = self._next()
        if self.partition_by is None:
            self._aligned(df).write.mode("errorifexists").parquet(folder)
            self._record(version, folder, batch)
            return version
        return self._commit_manifest(self._write_parts(df, folder), version, folder, batch)

    def commit_partitions(self, df: DataFrame, batch: str, keys) -> int:
        """Replace the partitions ``keys`` with ``df`` (their complete new
        content; a key missing from ``df`` becomes empty) and keep every other
        partition of the current version as it is."""
        if self.partition_by is None:
            raise ValueError("commit_partitions needs a partitioned table")
        version, folder = self._next()
        entries = {k: p for k, p in self.manifest().items() if k not in set(keys)}
        entries.update(self._write_parts(df, folder))
        return self._commit_manifest(entries, version, folder, batch)
