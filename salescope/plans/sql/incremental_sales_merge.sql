-- Enriched lines from the latest header per order and the distinct line rows.
WITH o AS (
  SELECT * FROM raw_orders QUALIFY row_number() OVER (PARTITION BY o_orderkey ORDER BY o_loaded_at DESC) = 1
),
l AS (SELECT DISTINCT * FROM raw_lineitems)
SELECT
  o.o_orderkey AS order_id, l.l_linenumber AS line_number, o.o_custkey AS customer_id,
  c.c_name AS customer_name, c.c_mktsegment AS market_segment, c.c_nationkey AS nation_id,
  l.l_partkey AS product_id, p.p_name AS product_name, p.p_mfgr AS manufacturer,
  p.p_type AS product_type, p.p_size AS product_size, l.l_quantity AS quantity,
  l.l_extendedprice AS gross_revenue, l.l_discount AS discount_rate, l.l_tax AS tax_rate,
  CAST(ROUND(l.l_extendedprice * (1 - l.l_discount), 2) AS DECIMAL(18,2)) AS net_revenue,
  CAST(ROUND(l.l_extendedprice * l.l_discount, 2) AS DECIMAL(18,2)) AS discount_amount,
  o.o_orderdate AS order_date,
  CAST(date_trunc('month', o.o_orderdate) AS DATE) AS order_month,
  CAST(date_trunc('quarter', o.o_orderdate) AS DATE) AS order_quarter,
  CAST(year(o.o_orderdate) AS INTEGER) AS order_year,
  o.o_orderstatus AS order_status, l.l_shipmode AS ship_mode,
  CASE WHEN l.l_discount = 0 THEN 'No Promotion'
       WHEN l.l_discount < 0.05 THEN 'Low Discount'
       WHEN l.l_discount < 0.08 THEN 'Medium Discount'
       ELSE 'High Discount' END AS promotion_tier
FROM o
JOIN raw_customers c ON o.o_custkey = c.c_custkey
JOIN l ON o.o_orderkey = l.l_orderkey
JOIN raw_products p ON l.l_partkey = p.p_partkey
WHERE o.o_orderstatus <> 'P'
