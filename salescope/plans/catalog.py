"""Every batch job by name, for command-line runs and checks.

Streaming jobs need a folder of arriving files rather than a data location,
so they are run through ``salescope.streaming.jobs`` directly.
"""

from __future__ import annotations

from salescope.plans import (analyses, baskets, campaigns, changes, cleaning, customers, discounts, drivers, estimates,
                             incremental, models, order_book, pipeline, products, quality, reconciliation, reporting,
                             reporting_merge, star, timeseries)

_MODULES = (analyses, baskets, campaigns, discounts, drivers, changes, cleaning, customers, estimates, incremental, models,
            order_book, pipeline, products, quality, reconciliation, reporting, reporting_merge, star, timeseries)

JOB_NAMES = (
    "mom_revenue_growth", "promotion_effectiveness", "top_product_ranking",
    "customer_lifetime_value", "monthly_revenue_anomalies", "promotion_margin_by_tier", "analysis_refresh",
    "kpi_headline", "kpi_segment_trend", "kpi_promotion_comparison", "kpi_top_products",
    "kpi_segment_breakdown",
    "approx_distinct_buyers_monthly", "approx_order_value_quantiles", "approx_heavy_products",
    "sampled_tier_revenue_estimate",
    "frequent_product_sets", "product_pair_affinity", "promoted_basket_spillover",
    "customer_kmeans_segments", "segment_revenue_trend_fit", "discount_volume_elasticity",
    "monthly_revenue_forecast",
    "customer_cohort_retention", "repeat_purchase_gaps", "customer_rfm_scores",
    "monthly_active_customers", "top_customers_per_segment", "discount_dependency_by_customer",
    "customer_churn_risk",
    "order_value_percentiles", "product_pareto_share", "manufacturer_market_share",
    "price_realization_by_product", "promotion_volume_by_category",
    "customer_dim_upsert", "customer_dim_history", "order_status_apply",
    "incremental_sales_merge", "late_data_restatement",
    "source_preview", "duplicate_line_keys", "duplicate_order_keys", "orders_latest_version", "order_null_handling",
    "lineitem_exact_dedup", "orphan_line_report", "orders_without_lines",
    "invalid_line_quarantine", "late_arrival_profile", "source_quality_report",
    "discount_rate_histogram", "upload_ingest",
    "revenue_rollup_cube", "tier_segment_pivot", "rolling_three_month_revenue",
    "year_over_year_growth", "segment_revenue_share", "daily_revenue_calendar",
    "channel_revenue_mix", "order_size_distribution", "revenue_by_nation",
    "channel_delivery_performance", "segment_discount_intensity", "order_fulfilment_time",
    "line_pricing_measures", "fact_sales_view", "dim_customer_view", "dim_product_view",
    "dim_date_view", "star_sales_model", "revenue_monthly_view", "product_performance_view",
    "customer_kpi_view",
    "campaign_discount_attribution", "campaign_volume_uplift", "segment_revenue_as_sold",
    "list_price_change_impact", "revenue_change_bridge", "revenue_anomaly_drivers",
    "discount_depth_recommendation", "campaign_margin_effect", "buyer_product_offers",
    "order_book_consolidation", "revenue_source_reconciliation",
    "reporting_tables_merge", "layer_csv_export",
    "raw_landing", "sales_enriched_build", "reporting_publish", "dim_customer_export",
    "dim_date_export", "end_to_end_refresh",
)


def job(name: str):
    """The ``(spark, data_dir) -> DataFrame`` function of a batch job."""
    for module in _MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise KeyError(name)


def jobs() -> dict:
    return {name: job(name) for name in JOB_NAMES}
