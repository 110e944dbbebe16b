-- Sales of the promoted products during each campaign and in as many days before it.
WITH sales AS ({{sales_enriched}}),
sums AS (
  SELECT c.campaign_id,
         coalesce(sum(quantity) FILTER (order_date < start_date), 0) AS ub, coalesce(sum(quantity) FILTER (order_date >= start_date), 0) AS ud,
         coalesce(sum(net_revenue) FILTER (order_date < start_date), 0) AS rb, coalesce(sum(net_revenue) FILTER (order_date >= start_date), 0) AS rd
  FROM promotion_calendar c LEFT JOIN sales s
    ON s.order_date BETWEEN c.start_date - (c.end_date - c.start_date + 1)::INTEGER AND c.end_date
   AND (c.p_partkey = s.product_id OR c.p_partkey IS NULL AND c.p_type = s.product_type)
  WHERE c.start_date <= c.end_date
  GROUP BY c.campaign_id
)
SELECT campaign_id, ub AS units_before, ud AS units_during, {{ratio:(ud - ub) * 100|ub}} AS units_uplift_pct,
       rb AS revenue_before, rd AS revenue_during, {{ratio:(rd - rb) * 100|rb}} AS revenue_uplift_pct
FROM sums
