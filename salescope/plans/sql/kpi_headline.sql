-- Dashboard headline over the star model.
WITH star AS ({{star}})
SELECT SUM(net_revenue) AS total_net_revenue, COUNT(DISTINCT order_id) AS total_orders,
       {{ratio:SUM(discount_rate) * 100|COUNT(discount_rate)}} AS avg_discount_pct
FROM star
