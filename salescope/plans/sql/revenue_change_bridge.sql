-- Revenue change on the year before per manufacturer, by cause.
WITH yearly AS (
  SELECT product_id, manufacturer, order_year AS y, sum(quantity) AS u, sum(gross_revenue) AS g, sum(net_revenue) AS n FROM ({{sales_enriched}})
  WHERE order_year IS NOT NULL AND quantity IS NOT NULL AND gross_revenue IS NOT NULL AND net_revenue IS NOT NULL GROUP BY ALL
),
years AS (SELECT DISTINCT y FROM yearly WHERE y - 1 IN (SELECT y FROM yearly)),
pairs AS (
  SELECT coalesce(a.y, b.y + 1) AS y, coalesce(a.product_id, b.product_id) AS product_id, CASE WHEN a.product_id IS NULL THEN b.manufacturer ELSE a.manufacturer END AS manufacturer,
         coalesce(a.u, 0)::DOUBLE AS u, coalesce(a.g, 0)::DOUBLE AS g, coalesce(a.n, 0) AS n, coalesce(b.u, 0)::DOUBLE AS u0, coalesce(b.g, 0)::DOUBLE AS g0, coalesce(b.n, 0) AS n0
  FROM yearly a FULL JOIN yearly b ON a.product_id = b.product_id AND a.y = b.y + 1
),
split AS (SELECT *, least(u, g, n, u0, g0, n0) > 0 AS lasting FROM pairs WHERE y IN (SELECT y FROM years))
SELECT y AS order_year, manufacturer, sum(n0) AS revenue_before, sum(n) AS revenue_now,
       round(coalesce(sum((u - u0) * n0::DOUBLE / u0) FILTER (lasting), 0), 2) AS volume_effect,
       round(coalesce(sum((g - u * g0 / u0) * n0::DOUBLE / g0) FILTER (lasting), 0), 2) AS price_effect,
       round(coalesce(sum(n::DOUBLE - g * n0::DOUBLE / g0) FILTER (lasting), 0), 2) AS discount_effect,
       round(coalesce(sum((n - n0)::DOUBLE) FILTER (NOT lasting), 0), 2) AS assortment_effect
FROM split GROUP BY y, manufacturer
