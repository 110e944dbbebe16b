-- Order headers with no line.
SELECT o_orderkey, count(*) AS header_rows FROM raw_orders
WHERE o_orderkey IS NOT NULL
  AND o_orderkey NOT IN (SELECT l_orderkey FROM raw_lineitems WHERE l_orderkey IS NOT NULL)
GROUP BY o_orderkey
