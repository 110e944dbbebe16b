-- Exact nearest-rank percentiles of order value per segment.
WITH sales AS ({{sales_enriched}}),
v AS (SELECT market_segment, order_id, sum(net_revenue) AS order_value FROM sales GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY market_segment ORDER BY order_value, order_id) AS pos,
             count(*) OVER (PARTITION BY market_segment) AS n
      FROM v WHERE order_value IS NOT NULL)
SELECT market_segment, max(n) AS order_count,
       max(order_value) FILTER (WHERE pos = (n * 50 + 99) // 100) AS p50,
       max(order_value) FILTER (WHERE pos = (n * 90 + 99) // 100) AS p90,
       max(order_value) FILTER (WHERE pos = (n * 99 + 99) // 100) AS p99
FROM r GROUP BY market_segment
