-- Brute force: every product that goes with a bought one, ranked by its best similarity.
WITH sales AS ({{sales_enriched}}),
b AS (SELECT DISTINCT order_id, product_id FROM sales),
n AS (SELECT product_id, count(*) AS orders FROM b GROUP BY product_id),
p AS (SELECT x.product_id AS bought, y.product_id AS other, count(*) AS together
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id <> y.product_id GROUP BY 1, 2 HAVING count(*) >= 3),
sim AS (SELECT bought, other, together / (a.orders + o.orders - together) AS score
        FROM p JOIN n a ON a.product_id = bought JOIN n o ON o.product_id = other),
own AS (SELECT DISTINCT customer_id, product_id FROM sales),
c AS (SELECT own.customer_id, other, bought, score FROM own JOIN sim ON bought = own.product_id
      WHERE NOT EXISTS (SELECT 1 FROM own o WHERE o.customer_id = own.customer_id AND o.product_id = other)
      QUALIFY row_number() OVER (PARTITION BY own.customer_id, other ORDER BY score DESC, bought) = 1)
SELECT customer_id, row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, other) AS offer_rank,
       other AS product_id, bought AS because_product_id, score
FROM c QUALIFY offer_rank <= 5
