-- Segment-by-tier revenue matrix.
WITH sales AS ({{sales_enriched}})
SELECT market_segment,
       sum(net_revenue) FILTER (WHERE promotion_tier = 'No Promotion') AS no_promotion,
       sum(net_revenue) FILTER (WHERE promotion_tier = 'Low Discount') AS low_discount,
       sum(net_revenue) FILTER (WHERE promotion_tier = 'Medium Discount') AS medium_discount,
       sum(net_revenue) FILTER (WHERE promotion_tier = 'High Discount') AS high_discount,
       sum(net_revenue) AS total_revenue
FROM sales GROUP BY market_segment
