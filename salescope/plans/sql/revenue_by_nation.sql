-- Revenue, buyers and orders per buyer nation.
WITH sales AS ({{sales_enriched}})
SELECT nation_id, sum(net_revenue) AS total_revenue, count(DISTINCT customer_id) AS customer_count,
       count(DISTINCT order_id) AS order_count
FROM sales GROUP BY nation_id
