-- Realized unit price against list price per product.
WITH sales AS ({{sales_enriched}}),
p AS (SELECT product_id, sum(quantity) AS units, sum(net_revenue) AS net_total FROM sales
      WHERE quantity IS NOT NULL AND net_revenue IS NOT NULL GROUP BY product_id),
j AS (SELECT p.*, r.p_retailprice AS list_price FROM p LEFT JOIN raw_products r ON p.product_id = r.p_partkey)
SELECT product_id, units, net_total, list_price,
       {{ratio:net_total|units}} AS realized_unit_price,
       CASE WHEN units * list_price IS NULL OR units * list_price = 0 THEN NULL
            ELSE CAST(sign(net_total) * sign(units * list_price) *
                 ((2 * abs(CAST(round(net_total * 100) AS HUGEINT)) * 100 * 100 * 100 + abs(CAST(round(units * list_price * 10000) AS HUGEINT)))
                  // (2 * abs(CAST(round(units * list_price * 10000) AS HUGEINT)))) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) END AS realization_pct
FROM j
