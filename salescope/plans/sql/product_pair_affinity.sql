-- Brute force: product pairs sharing at least three orders, with confidence and lift.
WITH sales AS ({{sales_enriched}}),
b AS (SELECT DISTINCT order_id, product_id FROM sales WHERE product_id IS NOT NULL),
n AS (SELECT product_id, count(*) AS orders FROM b GROUP BY product_id),
m AS (SELECT count(DISTINCT order_id) AS m FROM b),
p AS (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS together_orders
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
      GROUP BY 1, 2 HAVING count(*) >= 3)
SELECT p.product_a, p.product_b, p.together_orders, na.orders AS orders_a, nb.orders AS orders_b,
       p.together_orders / na.orders AS confidence_a_b,
       p.together_orders * (SELECT m FROM m) / (na.orders * nb.orders) AS lift
FROM p JOIN n na ON p.product_a = na.product_id JOIN n nb ON p.product_b = nb.product_id
