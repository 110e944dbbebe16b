-- Units per line by tier against unpromoted lines, per category.
WITH sales AS ({{sales_enriched}}),
p AS (SELECT product_type, promotion_tier, count(*) AS line_count, sum(quantity) AS total_units,
             sum(quantity) AS qs, count(quantity) AS qn FROM sales GROUP BY 1, 2),
j AS (SELECT p.*, b.qs AS bs, b.qn AS bn FROM p
      LEFT JOIN p b ON p.product_type IS NOT DISTINCT FROM b.product_type AND b.promotion_tier = 'No Promotion')
SELECT product_type, promotion_tier, line_count, total_units, {{ratio:qs|qn}} AS avg_quantity,
       CASE WHEN bn > 0 THEN {{ratio:(qs * bn - bs * qn) * 100|qn * bs}} END AS uplift_pct
FROM j
