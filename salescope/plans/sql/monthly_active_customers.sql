-- Active, new and returning buyers per month with their revenue.
WITH sales AS ({{sales_enriched}}),
p AS (SELECT customer_id, order_month, sum(net_revenue) AS rev FROM sales
      WHERE order_month IS NOT NULL GROUP BY 1, 2),
f AS (SELECT customer_id, min(order_month) AS fm FROM p GROUP BY 1)
SELECT order_month, count(*) AS active_customers,
       count(*) FILTER (WHERE order_month = fm) AS new_customers,
       coalesce(sum(rev) FILTER (WHERE order_month = fm), 0) AS new_revenue,
       coalesce(sum(rev) FILTER (WHERE order_month <> fm), 0) AS returning_revenue
FROM p JOIN f USING (customer_id) GROUP BY order_month
