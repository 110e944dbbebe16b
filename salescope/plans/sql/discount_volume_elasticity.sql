-- Least-squares units per line against discount rate, per category.
WITH sales AS ({{sales_enriched}}),
p AS (SELECT product_type, discount_rate::DOUBLE AS x, quantity::DOUBLE AS y FROM sales
      WHERE quantity IS NOT NULL AND discount_rate IS NOT NULL)
SELECT product_type, count(*) AS n_lines,
       CASE WHEN min(x) <> max(x) THEN regr_slope(y, x) END AS slope,
       CASE WHEN min(x) <> max(x) THEN regr_intercept(y, x) END AS intercept
FROM p GROUP BY product_type
