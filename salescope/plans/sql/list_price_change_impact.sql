-- Units per line under the old and the new list price of each change.
WITH sales AS ({{sales_enriched}}),
marked AS (
  SELECT *, lag(list_price) OVER (PARTITION BY p_partkey ORDER BY valid_from) AS old_price
  FROM (SELECT DISTINCT * FROM list_prices WHERE list_price IS NOT NULL)
),
periods AS (
  SELECT *, lag(valid_from) OVER w AS old_from, lead(valid_from) OVER w AS until
  FROM marked WHERE old_price IS NULL OR old_price <> list_price WINDOW w AS (PARTITION BY p_partkey ORDER BY valid_from)
),
counted AS (
  SELECT p_partkey, p.valid_from, p.old_price, p.list_price,
         count(quantity) FILTER (order_date < p.valid_from) AS cb, sum(quantity) FILTER (order_date < p.valid_from) AS sb,
         count(quantity) FILTER (order_date >= p.valid_from) AS ca, sum(quantity) FILTER (order_date >= p.valid_from) AS sa
  FROM periods p LEFT JOIN sales ON product_id = p_partkey AND order_date >= old_from AND (until IS NULL OR order_date < until)
  WHERE p.old_price IS NOT NULL GROUP BY ALL
)
SELECT p_partkey AS product_id, valid_from, old_price, list_price AS new_price, cb AS lines_before, {{ratio:sb|cb}} AS avg_units_before,
       ca AS lines_after, {{ratio:sa|ca}} AS avg_units_after, {{ratio:(sa * cb - sb * ca) * 100|sb * ca}} AS units_change_pct
FROM counted
