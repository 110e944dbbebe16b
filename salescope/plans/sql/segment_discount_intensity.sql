-- Monthly discount share of gross revenue and promoted-line share per segment.
WITH sales AS ({{sales_enriched}}),
a AS (SELECT order_month, market_segment, count(*) AS line_count, sum(gross_revenue) AS gross_total,
             sum(discount_amount) AS discount_total, count(*) FILTER (WHERE discount_rate > 0) AS promoted
      FROM sales WHERE order_month IS NOT NULL GROUP BY 1, 2)
SELECT order_month, market_segment, line_count, gross_total, discount_total,
       {{ratio:discount_total * 100|gross_total}} AS discount_pct,
       {{ratio:promoted * 100|line_count}} AS promoted_line_pct
FROM a
