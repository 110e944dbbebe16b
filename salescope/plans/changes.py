"""Change data: apply the buyer change feed (current state and full history)
and order status events, merging batch by batch into stored tables.

Merges are order-independent and idempotent: a change replaces the stored
state only when its (change time, change id) is greater than the one already
applied, and deletes leave a tombstone that carries that stamp, so a late,
older change can never resurrect a deleted buyer. Reruns of a committed batch
are skipped, and a stopped run resumes after its last committed batch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescope.operators.ranking import with_group_position, with_next
from salescope.operators.snapshots import SnapshotTable, part_key
from salescope.plans.cleaning import latest_orders
from salescope.session import checkpointed, run_dir
from salescope.sources.schemas import MONEY
from salescope.sources.tables import SourceTables

# Change operations of the buyer feed; any other value is ignored.
INSERT, UPDATE, DELETE = "I", "U", "D"
OPS = (INSERT, UPDATE, DELETE)
ATTRS = ["c_name", "c_nationkey", "c_acctbal", "c_mktsegment"]

CUSTOMER_STATE = T.StructType([
    T.StructField("c_custkey", T.LongType()),
    T.StructField("c_name", T.StringType()),
    T.StructField("c_nationkey", T.IntegerType()),
    T.StructField("c_acctbal", MONEY),
    T.StructField("c_mktsegment", T.StringType()),
    T.StructField("last_changed_at", T.TimestampNTZType()),
    T.StructField("last_update_id", T.LongType()),
    T.StructField("is_deleted", T.BooleanType()),
])
CUSTOMER_COLUMNS = ["c_custkey", *ATTRS, "last_changed_at"]


def batch_ends(df: DataFrame, ts: str) -> list[dt.datetime]:
    """Yearly load windows of a table: the exclusive end of each year seen in ``ts``.

    The list has one entry per calendar year, so collecting it is bounded.
    """
    years = sorted(r[0] for r in df.select(F.year(ts)).distinct().collect() if r[0] is not None)
    return [dt.datetime(y + 1, 1, 1) for y in years]


def in_window(ts: str, start: dt.datetime | None, end: dt.datetime):
    c = F.col(ts)
    cond = c < F.lit(end).cast("timestamp_ntz")
    if start is not None:
        cond = cond & (c >= F.lit(start).cast("timestamp_ntz"))
    return cond


def valid_changes(updates: DataFrame) -> DataFrame:
    """One row per change id, only the known operations."""
    return updates.dropDuplicates(["update_id"]).where(F.col("op").isin(*OPS))


def latest_change_per_key(changes: DataFrame) -> DataFrame:
    """The deciding change per buyer: greatest change time, then change id."""
    best = F.max(F.struct("changed_at", "update_id", "op", *ATTRS)).alias("_c")
    return changes.groupBy("c_custkey").agg(best).select(
        "c_custkey", *[F.col(f"_c.{c}").alias(c) for c in ["changed_at", "update_id", "op", *ATTRS]])


def initial_customer_state(customers: DataFrame) -> DataFrame:
    return customers.select("c_custkey", *ATTRS,
                            F.lit(None).cast("timestamp_ntz").alias("last_changed_at"),
                            F.lit(None).cast("bigint").alias("last_update_id"),
                            F.lit(False).alias("is_deleted"))


def merge_customer_changes(state: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply a batch of changes to the buyer state (with tombstones)."""
    ch = latest_change_per_key(valid_changes(changes)).select(
        F.col("c_custkey").alias("_k"), *[F.col(c).alias(f"_n_{c}") for c in
                                          ["changed_at", "update_id", "op", *ATTRS]])
    j = state.join(ch, state.c_custkey == ch._k, "full_outer")
    newer = F.col("_k").isNotNull() & (
        F.col("c_custkey").isNull() | F.col("last_changed_at").isNull()
        | (F.struct(F.col("_n_changed_at"), F.col("_n_update_id"))
           > F.struct(F.col("last_changed_at"), F.col("last_update_id"))))

    def pick(new: str, old: str):
        return F.when(newer, F.col(new)).otherwise(F.col(old))

    return j.select(
        pick("_k", "c_custkey").alias("c_custkey"),
        *[pick(f"_n_{a}", a).alias(a) for a in ATTRS],
        pick("_n_changed_at", "last_changed_at").alias("last_changed_at"),
        pick("_n_update_id", "last_update_id").alias("last_update_id"),
        F.when(newer, F.col("_n_op") == DELETE).otherwise(F.col("is_deleted")).alias("is_deleted"))


def customer_view(state: DataFrame) -> DataFrame:
    """Live buyers of a state table, without bookkeeping columns."""
    return state.where(~F.col("is_deleted")).select(*CUSTOMER_COLUMNS)


def upsert_customers(customers: DataFrame, updates: DataFrame) -> DataFrame:
    """All changes applied at once (the result every batch split converges to)."""
    return customer_view(merge_customer_changes(initial_customer_state(customers), updates))


def run_customer_upsert(customers: DataFrame, updates: DataFrame, table: SnapshotTable) -> DataFrame:
    """Merge the feed into ``table`` one arrival year at a time, resuming
    after the last committed batch; returns the live buyer table."""
    done = set(table.batches())
    if "initial" not in done:
        table.commit(initial_customer_state(customers), "initial")
    start = None
    for end in batch_ends(updates, "received_at"):
        batch_id = f"received<{end.isoformat()}"
        if batch_id not in done:
            batch = updates.where(in_window("received_at", start, end))
            table.commit(merge_customer_changes(table.read(), batch), batch_id)
        start = end
    return customer_view(table.read())


HISTORY_SCHEMA = T.StructType([
    T.StructField("c_custkey", T.LongType()),
    T.StructField("version", T.IntegerType()),
    T.StructField("c_name", T.StringType()),
    T.StructField("c_nationkey", T.IntegerType()),
    T.StructField("c_acctbal", MONEY),
    T.StructField("c_mktsegment", T.StringType()),
    T.StructField("valid_from", T.TimestampNTZType()),
    T.StructField("valid_to", T.TimestampNTZType()),
    T.StructField("is_current", T.BooleanType()),
])


def build_history(customers: DataFrame, updates: DataFrame) -> DataFrame:
    """Every version of every buyer with its validity interval.

    The master row opens version 1; each insert or update closes the open
    version and opens the next; a delete only closes. So a version ends at
    the time of the next event of its buyer. The next event and the version
    number come from distributed positions, not from a per-buyer window.
    """
    base = customers.select("c_custkey", *ATTRS, F.col("c_loaded_at").alias("_t"),
                            F.lit(0).alias("_kind"), F.lit(None).cast("bigint").alias("_id"),
                            F.lit(True).alias("_opens"))
    ch = valid_changes(updates).select("c_custkey", *ATTRS, F.col("changed_at").alias("_t"),
                                       F.lit(1).alias("_kind"), F.col("update_id").alias("_id"),
                                       (F.col("op") != DELETE).alias("_opens"))
    events = base.unionByName(ch)
    order = [F.col("_kind").asc(), F.col("_t").asc_nulls_last(), F.col("_id").asc_nulls_first()]
    linked = with_next(events, ["c_custkey"], order, ["_t"], prefix="_next")
    versions = linked.where(F.col("_opens"))
    numbered = with_group_position(versions, ["c_custkey"], order, name="version")
    return numbered.select(
        "c_custkey", F.col("version").cast("int"), *ATTRS,
        F.col("_t").alias("valid_from"), F.col("_next_t").alias("valid_to"),
        F.col("_next_t").isNull().alias("is_current"))


def run_customer_history(customers: DataFrame, updates: DataFrame, table: SnapshotTable) -> DataFrame:
    """Extend the stored history one arrival year at a time: only buyers with
    new changes are rebuilt (from their master row and all changes received
    so far), every other buyer's versions are kept as stored."""
    done = set(table.batches())
    if "initial" not in done:
        table.commit(build_history(customers, updates.where(F.lit(False))), "initial")
    start = None
    for end in batch_ends(updates, "received_at"):
        batch_id = f"received<{end.isoformat()}"
        if batch_id not in done:
            touched = updates.where(in_window("received_at", start, end)).select("c_custkey").distinct()
            seen = updates.where(in_window("received_at", None, end)).join(touched, "c_custkey", "left_semi")
            rebuilt = build_history(customers.join(touched, "c_custkey", "left_semi"), seen)
            kept = table.read().join(touched, "c_custkey", "left_anti")
            table.commit(kept.unionByName(rebuilt), batch_id)
        start = end
    return table.read()


STATUS_STATE = T.StructType([
    T.StructField("o_orderkey", T.LongType()),
    T.StructField("current_status", T.StringType()),
    T.StructField("status_time", T.TimestampNTZType()),
    T.StructField("status_source", T.StringType()),
    T.StructField("last_event_id", T.LongType()),
    T.StructField("order_month", T.DateType()),
])
STATUS_COLUMNS = ["o_orderkey", "current_status", "status_time", "status_source"]
# The stored status table is partitioned by the order's month: events mostly
# concern recent orders, so a batch rewrites few months.
STATUS_LAYOUT = "order_month"


def initial_status(orders: DataFrame) -> DataFrame:
    base = latest_orders(orders)
    return base.select("o_orderkey", F.col("o_orderstatus").alias("current_status"),
                       F.lit(None).cast("timestamp_ntz").alias("status_time"),
                       F.lit("header").alias("status_source"),
                       F.lit(None).cast("bigint").alias("last_event_id"),
                       F.trunc("o_orderdate", "month").alias("order_month"))


def latest_events(state: DataFrame, events: DataFrame) -> DataFrame:
    """The newest (time, id) event with a status per order known to ``state``."""
    ev = events.dropDuplicates(["event_id"]).where(F.col("new_status").isNotNull())
    ev = ev.join(state.select(F.col("o_orderkey").alias("_k")), F.col("o_orderkey") == F.col("_k"),
                 "left_semi")
    return ev.groupBy("o_orderkey").agg(
        F.max(F.struct("event_time", "event_id", "new_status")).alias("_e")) \
        .select(F.col("o_orderkey").alias("_k"), F.col("_e.event_time").alias("_t"),
                F.col("_e.event_id").alias("_id"), F.col("_e.new_status").alias("_s"))


def apply_latest_events(state: DataFrame, best: DataFrame) -> DataFrame:
    j = state.join(best, F.col("o_orderkey") == F.col("_k"), "left")
    newer = F.col("_k").isNotNull() & (
        (F.col("status_source") == "header")
        | (F.struct(F.col("_t"), F.col("_id")) > F.struct(F.col("status_time"), F.col("last_event_id"))))
    return j.select(
        "o_orderkey",
        F.when(newer, F.col("_s")).otherwise(F.col("current_status")).alias("current_status"),
        F.when(newer, F.col("_t")).otherwise(F.col("status_time")).alias("status_time"),
        F.when(newer, F.lit("event")).otherwise(F.col("status_source")).alias("status_source"),
        F.when(newer, F.col("_id")).otherwise(F.col("last_event_id")).alias("last_event_id"),
        STATUS_LAYOUT)


def merge_status_events(state: DataFrame, events: DataFrame) -> DataFrame:
    """Apply status events to known orders; the newest (time, id) wins."""
    return apply_latest_events(state, latest_events(state, events))


def merge_status_batch(table: SnapshotTable, events: DataFrame, batch_id: str) -> int:
    """Merge one batch of events, rewriting only the months of touched orders."""
    state = table.read()
    best = checkpointed(latest_events(state, events))
    months = state.join(best, F.col("o_orderkey") == F.col("_k"), "left_semi") \
                  .select(part_key(STATUS_LAYOUT).alias("p")).distinct()
    keys = [r.p for r in months.collect()]  # one per calendar month at most
    touched = apply_latest_events(table.read_partitions(keys), best)
    return table.commit_partitions(touched, batch_id, keys)


def run_status_apply(orders: DataFrame, events: DataFrame, table: SnapshotTable) -> DataFrame:
    done = set(table.batches())
    if "initial" not in done:
        table.commit(initial_status(orders), "initial")
    start = None
    for end in batch_ends(events, "received_at"):
        batch_id = f"received<{end.isoformat()}"
        if batch_id not in done:
            merge_status_batch(table, events.where(in_window("received_at", start, end)), batch_id)
        start = end
    return table.read().select(*STATUS_COLUMNS)


# Jobs over a data location; each keeps its stored table in a fresh folder.

def customer_dim_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Buyer master with the change feed merged in, batch by batch."""
    t = SourceTables(spark, root)
    table = SnapshotTable(spark, run_dir(spark, "customer_dim_upsert"), CUSTOMER_STATE)
    return run_customer_upsert(t.customers, t.customer_updates, table)


def customer_dim_history(spark: SparkSession, root: str) -> DataFrame:
    """Every buyer version with validity intervals, extended batch by batch."""
    t = SourceTables(spark, root)
    table = SnapshotTable(spark, run_dir(spark, "customer_dim_history"), HISTORY_SCHEMA)
    return run_customer_history(t.customers, t.customer_updates, table)


def order_status_apply(spark: SparkSession, root: str) -> DataFrame:
    """Current status of every order from headers and status events."""
    t = SourceTables(spark, root)
    table = SnapshotTable(spark, run_dir(spark, "order_status_apply"), STATUS_STATE,
                          partition_by=STATUS_LAYOUT)
    return run_status_apply(t.orders, t.status_events, table)
