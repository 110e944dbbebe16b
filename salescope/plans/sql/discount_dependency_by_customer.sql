-- Discount share of gross spend and promoted-line share per buyer.
WITH sales AS ({{sales_enriched}}),
a AS (SELECT customer_id, sum(gross_revenue) AS gross_total, sum(discount_amount) AS discount_total,
             count(*) FILTER (WHERE discount_rate > 0) AS promoted, count(*) AS lines
      FROM sales GROUP BY customer_id)
SELECT customer_id, gross_total, discount_total,
       {{ratio:discount_total * 100|gross_total}} AS discount_share_pct,
       {{ratio:promoted * 100|lines}} AS promoted_line_pct
FROM a
