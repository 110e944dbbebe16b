"""Stored reporting tables, the layers as CSV, offers and the order book, on rows made up for these tests."""

import datetime as dt
import uuid
from decimal import Decimal

import pytest
from helpers import data_dir
from salescope.plans import baskets, reporting
from salescope.plans.incremental import current_sales
from salescope.sources.tables import SourceTables


def test_merges_leave_comments_unread(spark, capsys):
    tables = SourceTables(spark, data_dir("odd"))
    current_sales(tables.orders, tables.lineitems, tables.customers, tables.products).explain()
    plan = capsys.readouterr().out
    assert "l_linenumber" in plan and "_comment" not in plan


def test_offers_are_new_to_the_buyer(spark):
    together = [(1, 2)] * 3 + [(1, 3)] * 4 + [(4, 5)] * 2
    rows = [(100 + i, i, p) for i, pair in enumerate(together) for p in pair] + [(1, 1000, 1), (2, 1001, 3), (2, 1002, 1)]
    offers = baskets.next_offers(spark.createDataFrame(rows, "customer_id long, order_id long, product_id long")).where("customer_id < 100")
    # Product 1 is in nine orders, 2 in three and 3 in five.
    assert sorted(map(tuple, offers.collect())) == [(1, 1, 3, 1, 4 / 10), (1, 2, 2, 1, 3 / 9), (2, 1, 2, 1, 3 / 9)]


def test_offers_of_long_lists_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(baskets, "FIRST_STRETCH", 2)
    # Product 1 is in most orders, and buyer 1 has most products, so both have long lists.
    rows = sorted({(1 if o % 4 else o, o, p) for o in range(300) for p in (1, 2 + o % 7, 2 + o % 30, 2 + o * o % 40)})
    orders, owned = {}, {}
    for buyer, order, product in rows:
        orders.setdefault(product, set()).add(order)
        owned.setdefault(buyer, set()).add(product)
    similar = {(a, b): len(orders[a] & orders[b]) / len(orders[a] | orders[b]) for a in orders for b in orders if a != b and len(orders[a] & orders[b]) >= 3}
    expected = []
    for buyer, products in owned.items():
        best = [min(((-similar[a, b], b, a) for a in products if (a, b) in similar), default=None) for b in orders if b not in products]
        expected += [(buyer, i, b, a, -score) for i, (score, b, a) in enumerate(sorted(filter(None, best))[:5], 1)]
    offers = baskets.next_offers(spark.createDataFrame(rows, "customer_id long, order_id long, product_id long"))
    assert sorted(map(tuple, offers.collect())) == sorted(expected) != []
