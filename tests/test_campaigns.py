"""Campaigns, list prices, segments at sale, revenue effects and discount depth on rows made up for these tests."""

import datetime as dt
import random
from decimal import Decimal

import pytest

from salescope.operators.ranges import range_totals
from salescope.plans import campaigns, discounts, drivers


def day(n):
    return dt.date(2024, 1, 1) + dt.timedelta(n)


CALENDAR = "campaign_id long, p_partkey long, p_type string, start_date date, end_date date, planned_rate decimal(12,2)"


def test_product_campaigns_go_first_then_the_latest(spark):
    calendar = spark.createDataFrame([
        (1, 7, None, day(0), day(9), Decimal("0.10")), (2, None, "toys", day(5), day(9), Decimal("0.20")), (3, 7, None, day(3), day(4), None),
        (4, 7, None, day(3), day(4), Decimal("0.01")), (5, 8, None, day(0), None, Decimal("0.10")), (6, None, None, day(0), day(9), Decimal("0.10")),
        (7, 7, None, day(-9000), day(99999), Decimal("0.05"))], CALENDAR)
    lines = [(7, "toys", day(0)), (7, "toys", day(3)), (7, "toys", day(9)), (8, "toys", day(9)), (8, "toys", day(4)), (7, None, day(12)), (9, None, None)]
    sales = spark.createDataFrame([(*line, Decimal("10.05"), Decimal("0.05"), Decimal("0.50")) for line in lines] + [(7, "toys", day(0), Decimal("1.00"), rate, None) for rate in (None, Decimal("0.00"))],
                                  "product_id long, product_type string, order_date date, gross_revenue decimal(12,2), discount_rate decimal(12,2), discount_amount decimal(18,2)")
    found = {r.campaign_id: (r.line_count, r.total_discount_given, r.planned_discount) for r in campaigns.attribute_discounts(sales, calendar).collect()}
    half, none = Decimal("0.50"), Decimal("0.00")
    assert found == {1: (2, 2 * half, Decimal("2.02")), 2: (1, half, Decimal("2.01")), 3: (0, none, None), 4: (1, half, Decimal("0.10")), 5: (0, none, none), 6: (0, none, none),
                     7: (1, half, half), None: (2, 2 * half, None)}


def test_range_totals_equal_plain_sums(spark):
    draw = random.Random(3)
    daily = {(k, day(n)): draw.randrange(-5, 50) for k in "ab" for n in range(40) if draw.random() < 0.6}
    ranges = [(i, draw.choice("abc"), day(first := draw.randrange(-5, 40)), day(first + draw.randrange(20))) for i in range(60)]
    found = range_totals(spark.createDataFrame([(*k, v) for k, v in daily.items()], "k string, d date, v long"),
                         spark.createDataFrame(ranges, "id long, k string, first date, last date"), "k", "d", ["v"])
    assert {r.id: r.v for r in found.collect()} == {i: sum(v for (key, d), v in daily.items() if key == k and first <= d <= last) for i, k, first, last in ranges}


def test_uplift_counts_a_line_in_every_campaign(spark):
    calendar = spark.createDataFrame([(1, 7, "toys", day(10), day(11), None), (2, None, "toys", day(10), day(10), None), (3, None, None, day(0), day(30), None), (4, 7, None, day(3), day(1), None)], CALENDAR)
    lines = [(7, "toys", 8, 2), (7, "toys", 9, 1), (7, "toys", 10, 4), (8, "toys", 10, 5), (7, "toys", 11, 2), (7, "toys", 12, 9), (7, "toys", 7, 9)]
    sales = spark.createDataFrame([(p, kind, day(d), Decimal(n), Decimal(n)) for p, kind, d, n in lines], "product_id long, product_type string, order_date date, quantity decimal(12,2), net_revenue decimal(18,2)")
    found = {r.campaign_id: (r.units_before, r.units_during, r.units_uplift_pct) for r in campaigns.uplift(sales, calendar).collect()}
    assert found == {1: (3, 6, 100), 2: (1, 9, 800), 3: (0, 0, None)}


def test_price_changes_compare_whole_periods(spark):
    prices = spark.createDataFrame([(7, day(0), Decimal(5)), (7, day(0), Decimal(5)), (7, day(5), Decimal(5)), (7, day(8), None), (7, day(10), Decimal(6)), (7, day(20), Decimal(5)), (8, day(0), Decimal(1))],
                                   "p_partkey long, valid_from date, list_price decimal(12,2)")
    sales = spark.createDataFrame([(7, day(d), q if q is None else Decimal(q)) for d, q in ((-1, 90), (0, 4), (9, 2), (10, 1), (19, 1), (19, None), (19, 2))], "product_id long, order_date date, quantity decimal(12,2)")
    found = [tuple(r) for r in drivers.price_change_impact(sales, prices).orderBy("valid_from").collect()]
    assert found == [(7, day(10), 5, 6, 2, 3, 3, Decimal("1.33"), Decimal("-55.56")), (7, day(20), 6, 5, 3, Decimal("1.33"), 0, None, None)]


def test_segments_are_those_of_the_day_of_sale(spark):
    midnight = dt.datetime(2024, 1, 11)
    history = spark.createDataFrame([(1, "old", dt.datetime(2023, 1, 1), midnight), (1, "new", midnight, None), (2, "gone", dt.datetime(2023, 1, 1), midnight)],
                                    "c_custkey long, c_mktsegment string, valid_from timestamp_ntz, valid_to timestamp_ntz")
    sales = spark.createDataFrame([(c, day(d), day(0), "new", Decimal(n)) for c, d, n in ((1, 9, 1), (1, 10, 2), (2, 9, 4), (2, 10, 8), (3, 0, 16))],
                                  "customer_id long, order_date date, order_month date, market_segment string, net_revenue decimal(18,2)")
    found = {r.market_segment: (r.revenue_as_sold, r.revenue_by_master, r.moved_revenue) for r in drivers.revenue_by_segment_at_sale(sales, history).collect()}
    assert found == {"old": (1, 0, 1), "new": (2, 31, -29), "gone": (4, 0, 4), None: (24, 0, 24)}


def test_effects_add_up_to_the_change(spark):
    rows = [(1, "m", 2022, 10, 100, 90), (1, "m", 2023, 20, 220, 176), (2, "m", 2023, 1, 7, 7), (3, None, 2022, 1, 5, 5), (1, "m", 2025, 1, 1, 1)]
    sales = spark.createDataFrame([(p, m, y, *map(Decimal, x)) for p, m, y, *x in rows], "product_id long, manufacturer string, order_year int, quantity decimal(12,2), gross_revenue decimal(12,2), net_revenue decimal(18,2)")
    found = {r.manufacturer: tuple(r)[2:] for r in drivers.change_bridge(sales).collect()}
    assert found == {"m": (90, 183, 90.0, 18.0, -22.0, 7.0), None: (5, 0, 0.0, 0.0, 0.0, -5.0)}


def test_deviations_of_members_add_up(spark):
    rows = [(day(31 * m), "s" if m % 2 else None, "mail", 1000 if m == 3 else 10) for m in range(8)]
    sales = spark.createDataFrame([(month, s, "m", "t", mode, "High", Decimal(n)) for month, s, mode, n in rows],
                                  "order_month date, market_segment string, manufacturer string, product_type string, ship_mode string, promotion_tier string, net_revenue decimal(18,2)")
    found = drivers.anomaly_drivers(sales).collect()
    assert len(found) == 6 and {r.order_month for r in found} == {day(93)}
    by = {(r.dimension, r.member): r for r in found}
    assert by["market_segment", None].month_revenue == 0 and by["market_segment", "s"].mean_revenue == pytest.approx(1030 / 8)
    assert sum(r.share_pct for r in found if r.dimension == "market_segment") == pytest.approx(100) == by["ship_mode", "mail"].share_pct


def test_recommended_rates_follow_demand(spark):
    # Toys sell much better at a discount, tools don't.
    draw, rows = random.Random(2), []
    for i in range(6000):
        rate, kind = draw.randrange(11) / 100, draw.choice(("toys", "tools"))
        units = 10 + (400 * rate if kind == "toys" else 0) + draw.gauss(0, 2)
        rows.append((kind, day(31 * (i % 36)).replace(day=1), rate, max(units, 1.0), 10.0, 4.0))
    found = {r.product_type: r for r in discounts.recommend_rates(spark.createDataFrame(rows, "category string, month date, rate double, units double, price double, cost double")).collect()}
    assert (found["toys"].recommended_rate, found["tools"].recommended_rate) == (Decimal("0.10"), Decimal("0.00"))
    assert found["toys"].units_error < 0.3 * found["toys"].units_error_of_mean and found["toys"].expected_margin > 1.5 * found["toys"].margin_without_discount
