-- Orders and revenue by number of enriched lines per order.
WITH sales AS ({{sales_enriched}}),
o AS (SELECT order_id, count(*) AS lines_per_order, sum(net_revenue) AS rev FROM sales GROUP BY order_id)
SELECT lines_per_order, count(*) AS order_count, sum(rev) AS total_revenue FROM o GROUP BY lines_per_order
