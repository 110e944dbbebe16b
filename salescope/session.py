"""Session helpers.

Library code never depends on static session settings: it only reads
``spark.checkpoint.dir`` to know where durable intermediate state may live.
``local_session`` is a convenience for command-line runs and tests.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int | str = "*", shuffle_partitions: int = 8,
                  app_name: str = "salescope") -> SparkSession:
    """Build (or reuse) a local session tuned for small, single-machine runs."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


# Settings for large clusters, applied when building a session (they are
# read at session start or per query; salescope never changes a session it
# did not build). Shuffle partitions start high and adaptive execution
# coalesces them to about the advisory size; skewed join partitions above
# the threshold are split; streaming state lives in RocksDB, off the heap.
CLUSTER_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.shuffle.partitions": "20000",
    "spark.sql.files.maxPartitionBytes": "512m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def cluster_session(app_name: str = "salescope", checkpoint_dir: str | None = None,
                    settings: dict | None = None) -> SparkSession:
    """Build a session for a cluster with ``CLUSTER_SETTINGS`` (plus ``settings``).

    ``checkpoint_dir`` must be a shared folder; it is used only when the
    cluster does not already name one in ``spark.checkpoint.dir``.
    """
    builder = SparkSession.builder.appName(app_name)
    for key, value in {**CLUSTER_SETTINGS, **(settings or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if not spark.sparkContext.getCheckpointDir() and not spark.conf.get("spark.checkpoint.dir", None):
        if checkpoint_dir is None:
            raise RuntimeError("name a shared checkpoint folder (spark.checkpoint.dir)")
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The durable folder this session may write intermediate state to.

    On a cluster this is ``spark.checkpoint.dir`` (a shared file system
    folder every executor can reach). A local session without one gets a
    fresh temporary folder, which is then set as its checkpoint dir.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a shared folder "
            "(for example an HDFS or object-store path) before running jobs")
    path = tempfile.mkdtemp(prefix="salescope-")
    sc.setCheckpointDir(path)
    return path


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared dir for one run of one job."""
    return f"{shared_dir(spark)}/{job}/{uuid.uuid4().hex[:12]}"


def checkpointed(df):
    """``df`` written to the shared checkpoint folder and read back (eagerly).

    Cuts lineage reliably: a lost executor re-reads the checkpoint files
    instead of recomputing (and possibly re-ordering) upstream stages.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df, job: str):
    """``df`` written as Parquet to a fresh folder under the shared dir and read back.

    Like ``checkpointed``, but compressed by column: for tables that grow with the data.
    """
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
