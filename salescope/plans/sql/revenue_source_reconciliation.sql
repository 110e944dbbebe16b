-- Each step counted by itself on the plain join of lines and headers.
WITH sales AS ({{sales_enriched}}),
l AS (SELECT *, row_number() OVER () AS row_id, coalesce(l_extendedprice, 0) AS price FROM raw_lineitems),
d AS (SELECT coalesce(l_extendedprice, 0) AS price FROM (SELECT DISTINCT * FROM raw_lineitems)),
pairing AS (SELECT l.*, o_orderstatus, row_number() OVER (PARTITION BY row_id) AS nth,
                   o_custkey IN (SELECT c_custkey FROM raw_customers) AS buyer, l_partkey IN (SELECT p_partkey FROM raw_products) AS product
            FROM l JOIN raw_orders ON o_orderkey = l_orderkey),
sold AS (SELECT *, coalesce(buyer, false) AS has_buyer, coalesce(product, false) AS has_product FROM pairing WHERE o_orderstatus <> 'P'),
steps AS (
  SELECT 1 AS step_no, 'distinct lines' AS step, count(*) AS row_count, sum(price) AS amount FROM d
  UNION ALL SELECT 2, 'repeated lines', count(*) - (SELECT count(*) FROM d), sum(price) - (SELECT sum(price) FROM d) FROM l
  UNION ALL SELECT 3, 'no order', -count(*), -sum(price) FROM l WHERE row_id NOT IN (SELECT row_id FROM pairing)
  UNION ALL SELECT 4, 'repeated orders', count(*), sum(price) FROM pairing WHERE nth > 1
  UNION ALL SELECT 5, 'not sold', -count(*), -sum(price) FROM pairing WHERE o_orderstatus IS NULL OR o_orderstatus = 'P'
  UNION ALL SELECT 6, 'unknown buyer', -count(*), -sum(price) FROM sold WHERE NOT has_buyer
  UNION ALL SELECT 7, 'unknown product', -count(*), -sum(price) FROM sold WHERE has_buyer AND NOT has_product
  UNION ALL SELECT 9, 'net revenue', count(*), sum(net_revenue) FROM sales
),
filled AS (SELECT step_no, step, row_count, coalesce(amount, 0) AS amount FROM steps)
SELECT * FROM filled
UNION ALL SELECT 8, 'discount', 0, 2 * sum(amount) FILTER (step_no = 9) - sum(amount) FROM filled
