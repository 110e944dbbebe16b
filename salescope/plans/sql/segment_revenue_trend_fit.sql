-- Least-squares monthly revenue trend per segment.
WITH sales AS ({{sales_enriched}}),
m AS (SELECT market_segment, order_month, sum(net_revenue)::DOUBLE AS y FROM sales
      WHERE order_month IS NOT NULL GROUP BY 1, 2),
p AS (SELECT market_segment, ((year(order_month) - 2018) * 12 + month(order_month) - 1)::DOUBLE AS x, y FROM m)
SELECT market_segment, count(*) AS n_months,
       CASE WHEN count(*) >= 2 THEN regr_slope(y, x) END AS slope,
       CASE WHEN count(*) >= 2 THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN count(*) >= 2 AND min(y) <> max(y) THEN regr_r2(y, x) END AS r2
FROM p GROUP BY market_segment
