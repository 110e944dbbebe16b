-- Products by revenue with cumulative share of the total.
WITH sales AS ({{sales_enriched}}),
t AS (SELECT product_id, sum(net_revenue) AS total_revenue FROM sales GROUP BY product_id),
r AS (SELECT product_id, total_revenue,
             row_number() OVER (ORDER BY total_revenue DESC, product_id) AS position,
             sum(total_revenue) OVER (ORDER BY total_revenue DESC, product_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
             sum(total_revenue) OVER () AS grand
      FROM t WHERE total_revenue IS NOT NULL)
SELECT product_id, total_revenue, position, {{ratio:cum * 100|grand}} AS cumulative_share_pct FROM r
