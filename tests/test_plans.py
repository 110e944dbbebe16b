"""Physical plans have the shape the jobs rely on at scale."""

from __future__ import annotations

import pytest

from helpers import data_dir
from salescope.plans import analyses, campaigns, catalog, customers
from salescope.plans.enrichment import load_sales


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_status_filter_and_pruning_reach_the_scan(spark):
    plan = _plan(analyses.monthly_revenue_anomalies(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(o_orderstatus), Not(EqualTo(o_orderstatus,P))" in plan
    # the orders scan reads only the columns the query needs
    scan = [line for line in plan.split("\n") if "raw_orders" in line and "ReadSchema" in line]
    assert scan and "o_comment" not in scan[0] and "o_clerk" not in scan[0]


def test_rank_filters_are_partial_group_limits(spark):
    root = data_dir("sf0.001")
    assert "WindowGroupLimit" in _plan(analyses.top_product_ranking(spark, root))
    assert "WindowGroupLimit" in _plan(customers.top_customers_per_segment(spark, root))


def test_orders_of_a_product_are_counted_without_a_table_of_all_lines(spark):
    plan = _plan(analyses.top_product_ranking(spark, data_dir("sf0.001")))
    keys = [line.split("functions=")[0] for line in plan.split("\n") if "HashAggregate(" in line]
    assert keys and not any("order_id" in k or "o_orderkey" in k for k in keys)


def test_campaign_days_of_products_are_not_broadcast(spark):
    plan = _plan(campaigns.campaign_discount_attribution(spark, data_dir("sf0.001")))
    joins = [line for line in plan.split("\n") if "Join [product_id" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)


def test_line_scan_is_not_read_whole_for_a_two_column_query(spark):
    sales = load_sales(spark, data_dir("sf0.001")).select("order_month", "net_revenue")
    scan = [line for line in _plan(sales).split("\n") if "raw_lineitems" in line and "ReadSchema" in line]
    assert scan and "l_comment" not in scan[0] and "l_shipinstruct" not in scan[0]


SQL_ONLY = [n for n in catalog.JOB_NAMES
            if n not in { "frequent_product_sets",
                         "product_pair_affinity"}
            and n not in {"customer_lifetime_value", "customer_rfm_scores", "order_value_percentiles",
                          "product_pareto_share", "customer_dim_history", "customer_dim_upsert",
                          "order_status_apply", "incremental_sales_merge", "raw_landing",
                          "sales_enriched_build", "reporting_publish", "end_to_end_refresh",
                          "dim_customer_export", "dim_date_export", "orders_latest_version",
                          "lineitem_exact_dedup", "invalid_line_quarantine", "upload_ingest",
                          "approx_heavy_products"}]
