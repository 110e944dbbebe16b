SELECT f.*, c.c_name AS customer_name, c.c_mktsegment AS market_segment, c.c_nationkey AS nation_id,
       p.p_name AS product_name, p.p_mfgr AS manufacturer, p.p_type AS product_type,
       p.p_size AS product_size, p.p_retailprice AS retail_price,
       d.year, d.quarter, d.month, d.month_name, d.day, d.month_start, d.quarter_start, d.quarter_label
FROM ({{fact_sales}}) f
LEFT JOIN raw_customers c ON f.customer_id = c.c_custkey
LEFT JOIN raw_products p ON f.product_id = p.p_partkey
LEFT JOIN ({{dim_date}}) d ON f.order_date = d.order_date
