"""Merges: snapshot commits, change-feed order independence, history, order
status, incremental sales merge, cleaning and CSV round trips."""

from __future__ import annotations

import datetime as dt
import itertools
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from compare import assert_same
from helpers import data_dir
from salescope.operators.dedup import latest_per_key
from salescope.operators.snapshots import SnapshotTable
from salescope.plans import analyses, changes, cleaning, incremental, pipeline
from salescope.sources import schemas
from salescope.sources.tables import SourceTables

T0 = dt.datetime(2020, 1, 1)


def _update(uid, key, op, name, changed_days, received_days):
    return (uid, key, op, name, 1, Decimal("1.00"), "S", T0 + dt.timedelta(days=changed_days),
            T0 + dt.timedelta(days=received_days))


def _customers(spark):
    rows = [(k, f"c{k}", None, 1, None, Decimal("0.00"), "S", None, T0) for k in (1, 2, 3)]
    return spark.createDataFrame(rows, schemas.RAW_CUSTOMERS)


UPDATES = [
    _update(10, 1, "U", "one-b", 5, 5),
    _update(11, 1, "D", None, 3, 30),     # late delete, older than the update: loses
    _update(12, 2, "D", None, 6, 6),
    _update(13, 2, "U", "two-b", 4, 40),  # late update, older than the delete: no resurrection
    _update(14, 4, "I", "four", 2, 2),    # insert of a new key
    _update(15, 3, "U", "three-b", 7, 7),
    _update(16, 3, "U", "three-c", 7, 8),  # same change time: higher id wins
    _update(16, 3, "U", "three-c", 7, 8),  # delivered twice
    _update(17, 1, "X", "bad", 9, 9),     # unknown operation: ignored
]


def test_customer_merge_is_order_independent(spark):
    custs = _customers(spark)
    results = set()
    for perm in itertools.islice(itertools.permutations(range(3)), 6):
        parts = [UPDATES[0:3], UPDATES[3:6], UPDATES[6:]]
        state = changes.initial_customer_state(custs)
        for i in perm:
            batch = spark.createDataFrame(parts[i], schemas.CUSTOMER_UPDATES)
            state = changes.merge_customer_changes(state, batch).checkpoint()
        results.add(tuple(sorted(tuple(r) for r in changes.customer_view(state).collect())))
    assert len(results) == 1
    final = {r[0]: r[1] for r in next(iter(results))}
    assert final == {1: "one-b", 3: "three-c", 4: "four"}


def test_merge_rerun_changes_nothing(spark):
    custs = _customers(spark)
    batch = spark.createDataFrame(UPDATES, schemas.CUSTOMER_UPDATES)
    once = changes.merge_customer_changes(changes.initial_customer_state(custs), batch).checkpoint()
    twice = changes.merge_customer_changes(once, batch)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_snapshot_resume_skips_committed(spark, scratch):
    custs = _customers(spark)
    updates = spark.createDataFrame(UPDATES, schemas.CUSTOMER_UPDATES)
    table = SnapshotTable(spark, f"{scratch}/c", changes.CUSTOMER_STATE)
    first = changes.run_customer_upsert(custs, updates, table)
    versions = len(table.commits())
    again = changes.run_customer_upsert(custs, updates, SnapshotTable(spark, f"{scratch}/c", changes.CUSTOMER_STATE))
    assert len(table.commits()) == versions
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, again.collect()))


def test_history_versions(spark):
    custs = _customers(spark)
    updates = spark.createDataFrame(UPDATES, schemas.CUSTOMER_UPDATES)
    hist = {(r.c_custkey, r.version): r for r in changes.build_history(custs, updates).collect()}
    # buyer 1: master, then U at day 5 (the D at day 3 closed the master first)
    assert hist[(1, 1)].valid_to == T0 + dt.timedelta(days=3)
    assert hist[(1, 2)].c_name == "one-b" and hist[(1, 2)].is_current
    # buyer 2: master closed by the U at day 4, which the D at day 6 closes
    assert hist[(2, 2)].valid_to == T0 + dt.timedelta(days=6) and not hist[(2, 2)].is_current
    # buyer 4 starts with its insert
    assert hist[(4, 1)].c_name == "four" and hist[(4, 1)].valid_from == T0 + dt.timedelta(days=2)
    assert (3, 3) in hist and hist[(3, 3)].c_name == "three-c"


def test_partitioned_snapshot_replaces_only_given_parts(spark, scratch):
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("m", T.IntegerType())])
    table = SnapshotTable(spark, f"{scratch}/p", schema, partition_by="m")
    table.commit(spark.createDataFrame([(1, 1), (2, 1), (3, 2), (4, None)], schema), "a")
    first = table.manifest()
    table.commit_partitions(spark.createDataFrame([(5, 2)], schema), "b", ["2", "3"])
    second = table.manifest()
    assert second["1"] == first["1"] and second["null"] == first["null"] and second["2"] != first["2"]
    assert sorted(tuple(r) for r in table.read().collect()) == sorted([(1, 1), (2, 1), (5, 2), (4, None)],
                                                                      key=lambda r: r)
    table.commit_partitions(spark.createDataFrame([], schema), "c", ["1"])
    assert "1" not in table.manifest() and table.read().count() == 2


def test_latest_per_key_is_idempotent(spark):
    orders = SourceTables(spark, data_dir("odd")).orders
    once = cleaning.latest_orders(orders)
    twice = cleaning.latest_orders(once)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    assert once.count() == orders.select("o_orderkey").distinct().count()


def test_latest_per_key_ties_on_rest(spark):
    df = spark.createDataFrame([(1, 5, "a"), (1, 5, "b"), (1, 4, "z"), (2, 1, None)], "k long, t int, v string")
    assert sorted(map(tuple, latest_per_key(df, ["k"], ["t"]).collect()),
                  key=lambda r: r[0]) == [(1, 5, "b"), (2, 1, None)]


def test_quarantine_splits_input_exactly(spark):
    lines = SourceTables(spark, data_dir("odd")).lineitems
    valid, bad = cleaning.split_invalid_lines(lines)
    assert valid.count() + bad.count() == lines.count()
    reasons = {r.reason for r in bad.select("reason").distinct().collect()}
    assert reasons <= set(cleaning.LINE_RULE_NAMES)


def test_null_handling(spark):
    data = [(1, 1, None, None, dt.date(2020, 1, 1), None, None, 0, None, "f", T0),
            (2, None, "F", None, dt.date(2020, 1, 1), None, None, 0, "x", "f", T0),
            (3, 1, " p", None, dt.date(2020, 1, 1), None, None, 0, "", "f", T0)]
    out = cleaning.handle_nulls(spark.createDataFrame(data, schemas.RAW_ORDERS)).orderBy("o_orderkey").collect()
    assert [(r.o_orderkey, r.o_orderstatus, r.o_comment) for r in out] == [(1, "UNKNOWN", ""), (3, " p", "")]


def test_upload_last_delivery_and_quarantine(spark):
    # made-up distributor upload rows for the test
    rows = [("f1.csv", 2, " 10 ", "5", "o", "1,50", "2024-01-02", "HIGH", "c"),
            ("f1.csv", 3, "#N/A", None, "F", "2.00", "unknown", "LOW", None),
            ("f2.csv", 2, "10", "x", " f ", "n/a", "03/01/2024", " LOW ", None),
            ("f2.csv", 3, "11", "", "", " 7 ", "20240105", "", None)]
    df = spark.createDataFrame(rows, schemas.ORDER_UPLOAD_ROWS)
    orders, quarantine = cleaning.ingest_uploads(df)
    got = {r.order_key: r for r in orders.collect()}
    assert set(got) == {10, 11}
    assert (got[10].file_name, got[10].customer_key, got[10].order_status, got[10].total_price,
            got[10].order_date, got[10].priority) == ("f2.csv", None, "F", None, dt.date(2024, 1, 3), "LOW")
    assert (got[11].order_status, got[11].total_price, got[11].order_date) == (None, Decimal("7.00"),
                                                                              dt.date(2024, 1, 5))
    assert [tuple(r) for r in quarantine.collect()] == [("f1.csv", 3)]


def test_csv_extract_round_trip(spark, scratch):
    # made-up buyer names with commas, quotes, line breaks, spaces and accents
    names = ["Plain", "Comma, Inc", 'Say "hi"', "Two\nlines", "  padded  ", "Ærø Ünïcode", "", None]
    rows = [(i, n, "SEG" if i % 2 else None, i, None, Decimal("0"), "S " if i % 3 else None, None, T0)
            for i, n in enumerate(names)]
    custs = spark.createDataFrame(rows, schemas.RAW_CUSTOMERS)
    back = pipeline.export_dim_customer(custs, f"{scratch}/dim_customer")
    expect = [(i, n, "S " if i % 3 else None, i) for i, n in enumerate(names)]
    got = sorted((tuple(r) for r in back.collect()), key=lambda r: r[0])
    assert [g[0] for g in got] == list(range(len(names)))
    for g, e in zip(got, expect):
        assert g[0] == e[0] and g[2] == e[2] and g[3] == e[3]
        assert g[1] == e[1], (g, e)
    header = spark.read.text(f"{scratch}/dim_customer").first().value
    assert header == "CUSTOMER_ID,CUSTOMER_NAME,MARKET_SEGMENT,NATION_ID"


def test_stored_sales_round_trip_with_layout(spark, scratch):
    from salescope.plans.enrichment import load_sales, read_stored_sales, store_sales
    sales = load_sales(spark, data_dir("odd"))
    path = f"{scratch}/staging"
    store_sales(sales, path)
    store_sales(sales, path)  # replaces the earlier copy
    back = read_stored_sales(spark, path, sales.schema)
    assert back.columns == sales.columns
    assert_same(back, [tuple(r) for r in sales.collect()])
    plan = back.where(F.col("market_segment") == "BUILDING")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "market_segment" in plan


def test_margin_counts_repeated_costs_once_and_sets_uncosted_lines_apart(spark):
    sales = spark.createDataFrame(
        [("High", 1, 5, Decimal("2.00"), Decimal("10.00")), ("High", 1, 6, Decimal("2.00"), Decimal("10.00")),
         ("High", 1, 5, None, Decimal("10.00")), ("Low", 2, 5, Decimal("1.00"), Decimal("4.00"))],
        "promotion_tier string, product_id long, l_suppkey long, quantity decimal(12,2), net_revenue decimal(18,2)")
    costs = spark.createDataFrame([(1, 5, Decimal("1.25")), (1, 5, Decimal("1.25")), (2, 5, None)],
                                  "p_partkey long, s_suppkey long, supply_cost decimal(12,2)")
    out = {r.promotion_tier: r for r in analyses.tier_margin(sales, costs).collect()}
    assert tuple(out["High"])[1:] == (1, 2, Decimal("10.00"), Decimal("2.50"), Decimal("7.50"), Decimal("75.00"))
    assert tuple(out["Low"])[1:] == (0, 1, None, None, None, None)
