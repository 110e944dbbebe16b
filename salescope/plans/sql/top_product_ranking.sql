-- Top ten dense revenue ranks of products grouped by name, manufacturer and type.
WITH sales AS ({{sales_enriched}}),
grouped AS (
  SELECT product_name, manufacturer, product_type,
         SUM(net_revenue) AS total_revenue, SUM(quantity) AS total_units,
         COUNT(DISTINCT order_id) AS order_count
  FROM sales GROUP BY product_name, manufacturer, product_type
),
ranked AS (
  SELECT *, DENSE_RANK() OVER (ORDER BY total_revenue DESC NULLS LAST) AS revenue_rank FROM grouped
)
SELECT * FROM ranked WHERE revenue_rank <= 10 ORDER BY revenue_rank
