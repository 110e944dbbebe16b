-- Deviation of every member from its mean month, in each month of unusual revenue.
WITH sales AS ({{sales_enriched}}),
months AS ({{monthly_revenue_anomalies}}),
long AS (
  SELECT order_month, net_revenue, unnest(['market_segment', 'manufacturer', 'product_type', 'ship_mode', 'promotion_tier']) AS dimension,
         unnest([market_segment, manufacturer, product_type, ship_mode, promotion_tier]) AS member FROM sales
),
members AS (SELECT dimension, member, coalesce(sum(net_revenue), 0)::DOUBLE / (SELECT count(monthly_revenue) FROM months) AS mean_revenue FROM long GROUP BY ALL),
sums AS (
  SELECT m.order_month, m.monthly_revenue::DOUBLE - m.avg_revenue AS unusual, b.dimension, b.member, b.mean_revenue,
         coalesce((SELECT sum(l.net_revenue) FROM long l WHERE l.order_month IS NOT DISTINCT FROM m.order_month AND l.dimension = b.dimension
                   AND l.member IS NOT DISTINCT FROM b.member), 0) AS month_revenue
  FROM months m, members b WHERE m.kpi_status <> 'Normal'
)
SELECT order_month, dimension, member, month_revenue, mean_revenue, month_revenue::DOUBLE - mean_revenue AS deviation,
       (month_revenue::DOUBLE - mean_revenue) / unusual * 100 AS share_pct
FROM sums
