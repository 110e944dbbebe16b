-- Brute force: every product set of two or more held by at least the minimum number of orders.
WITH RECURSIVE sales AS ({{sales_enriched}}),
b AS (SELECT DISTINCT order_id, product_id FROM sales WHERE product_id IS NOT NULL),
mc AS (SELECT greatest(2, (5 * count(DISTINCT order_id) + 999) // 1000) AS min_count FROM b),
f AS (SELECT b.* FROM b WHERE product_id IN (
        SELECT product_id FROM b GROUP BY product_id HAVING count(*) >= (SELECT min_count FROM mc))),
s(order_id, items, last) AS (
  SELECT order_id, [product_id], product_id FROM f
  UNION ALL
  SELECT s.order_id, list_append(s.items, f.product_id), f.product_id
  FROM s JOIN f ON s.order_id = f.order_id AND f.product_id > s.last
)
SELECT items AS product_ids, CAST(len(items) AS INTEGER) AS set_size, count(*) AS order_count
FROM s WHERE len(items) >= 2
GROUP BY items HAVING count(*) >= (SELECT min_count FROM mc)
