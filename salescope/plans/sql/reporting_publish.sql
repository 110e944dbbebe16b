-- Row counts of the seven published reporting relations.
WITH sales AS ({{sales_enriched}})
SELECT 'fact_sales' AS relation_name, (SELECT count(*) FROM ({{fact_sales}})) AS row_count
UNION ALL SELECT 'dim_customer', (SELECT count(*) FROM raw_customers)
UNION ALL SELECT 'dim_product', (SELECT count(*) FROM raw_products)
UNION ALL SELECT 'dim_date', (SELECT count(DISTINCT o_orderdate) + max(CASE WHEN o_orderdate IS NULL THEN 1 ELSE 0 END) FROM raw_orders)
UNION ALL SELECT 'vw_revenue_monthly', (SELECT count(*) FROM (SELECT DISTINCT order_month, order_year, market_segment, promotion_tier FROM sales))
UNION ALL SELECT 'vw_product_performance', (SELECT count(*) FROM (SELECT DISTINCT product_id, product_name, manufacturer, product_type, promotion_tier FROM sales))
UNION ALL SELECT 'vw_customer_kpi', (SELECT count(*) FROM (SELECT DISTINCT customer_id, customer_name, market_segment FROM sales))
