-- Order keys on more than one header row.
SELECT o_orderkey, count(*) AS cnt FROM raw_orders WHERE o_orderkey IS NOT NULL GROUP BY o_orderkey HAVING count(*) > 1
