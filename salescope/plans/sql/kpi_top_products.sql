-- Dashboard top ten product ids by net revenue.
WITH star AS ({{star}}),
totals AS (
  SELECT product_id, SUM(net_revenue) AS total_net_revenue FROM star
  WHERE product_id IS NOT NULL GROUP BY product_id
  ORDER BY total_net_revenue DESC NULLS LAST, product_id LIMIT 10
)
SELECT t.product_id, p.p_name AS product_name, t.total_net_revenue
FROM totals t LEFT JOIN raw_products p ON t.product_id = p.p_partkey
ORDER BY t.total_net_revenue DESC NULLS LAST, t.product_id
