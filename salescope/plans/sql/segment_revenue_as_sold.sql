-- Monthly revenue by the buyer's segment on the day of the order, and by that in the buyer master.
WITH sales AS (SELECT * FROM ({{sales_enriched}}) WHERE order_date IS NOT NULL),
history AS ({{customer_dim_history}}),
both_ways AS (
  SELECT order_month, h.c_mktsegment AS market_segment, net_revenue AS sold, 0 AS master
  FROM sales LEFT JOIN history h ON customer_id = h.c_custkey AND h.valid_from <= order_date AND (h.valid_to IS NULL OR h.valid_to > order_date)
  UNION ALL SELECT order_month, market_segment, 0, net_revenue FROM sales
)
SELECT order_month, market_segment, coalesce(sum(sold), 0) AS revenue_as_sold, coalesce(sum(master), 0) AS revenue_by_master,
       coalesce(sum(sold), 0) - coalesce(sum(master), 0) AS moved_revenue
FROM both_ways GROUP BY order_month, market_segment
