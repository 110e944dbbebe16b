-- Row counts of every output of the refresh.
WITH sales AS ({{sales_enriched}})
SELECT 'raw.orders' AS relation_name, (SELECT count(*) FROM raw_orders) AS row_count
UNION ALL SELECT 'raw.lineitem', (SELECT count(*) FROM raw_lineitems)
UNION ALL SELECT 'raw.customer', (SELECT count(*) FROM raw_customers)
UNION ALL SELECT 'raw.part', (SELECT count(*) FROM raw_products)
UNION ALL SELECT 'staging.sales_enriched', (SELECT count(*) FROM sales)
UNION ALL SELECT 'reporting.fact_sales', (SELECT count(*) FROM ({{fact_sales}}))
UNION ALL SELECT 'reporting.dim_customer', (SELECT count(*) FROM raw_customers)
UNION ALL SELECT 'reporting.dim_product', (SELECT count(*) FROM raw_products)
UNION ALL SELECT 'reporting.dim_date', (SELECT count(DISTINCT o_orderdate) + max(CASE WHEN o_orderdate IS NULL THEN 1 ELSE 0 END) FROM raw_orders)
UNION ALL SELECT 'reporting.vw_revenue_monthly', (SELECT count(*) FROM (SELECT DISTINCT order_month, order_year, market_segment, promotion_tier FROM sales))
UNION ALL SELECT 'reporting.vw_product_performance', (SELECT count(*) FROM (SELECT DISTINCT product_id, product_name, manufacturer, product_type, promotion_tier FROM sales))
UNION ALL SELECT 'reporting.vw_customer_kpi', (SELECT count(*) FROM (SELECT DISTINCT customer_id, customer_name, market_segment FROM sales))
UNION ALL SELECT 'export.dim_customer', (SELECT count(*) FROM raw_customers)
UNION ALL SELECT 'export.dim_date', (SELECT count(DISTINCT o_orderdate) + max(CASE WHEN o_orderdate IS NULL THEN 1 ELSE 0 END) FROM raw_orders)
