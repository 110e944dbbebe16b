-- Discounts by the campaign in force, the uncovered ones under null.
WITH lines AS (SELECT row_number() OVER () AS line, * FROM ({{sales_enriched}}) WHERE discount_rate <> 0),
found AS (
  SELECT l.*, c.campaign_id, c.planned_rate,
         row_number() OVER (PARTITION BY line ORDER BY c.p_partkey IS NULL, c.start_date DESC, c.campaign_id DESC) AS place
  FROM lines l LEFT JOIN promotion_calendar c
    ON l.order_date BETWEEN c.start_date AND c.end_date
   AND (c.p_partkey = l.product_id OR c.p_partkey IS NULL AND c.p_type = l.product_type)
),
ids AS (SELECT campaign_id, planned_rate FROM promotion_calendar UNION ALL SELECT DISTINCT NULL, NULL FROM found WHERE campaign_id IS NULL)
SELECT i.campaign_id, count(f.line) AS line_count, coalesce(sum(f.gross_revenue), 0) AS total_gross_revenue,
       coalesce(sum(f.discount_amount), 0) AS total_discount_given,
       CASE WHEN i.planned_rate IS NOT NULL THEN coalesce(sum(round(f.gross_revenue * i.planned_rate, 2)), 0) END AS planned_discount
FROM ids i LEFT JOIN (SELECT * FROM found WHERE place = 1) f ON i.campaign_id IS NOT DISTINCT FROM f.campaign_id
GROUP BY i.campaign_id, i.planned_rate
