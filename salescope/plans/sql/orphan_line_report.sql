-- Lines with an unknown order, buyer or product, per issue.
WITH po AS (
  SELECT o.o_orderkey, bool_or(c.c_custkey IS NOT NULL) AS known
  FROM raw_orders o LEFT JOIN raw_customers c ON o.o_custkey = c.c_custkey
  GROUP BY o.o_orderkey
),
t AS (
  SELECT l.l_extendedprice, po.o_orderkey IS NULL AS om,
         (po.o_orderkey IS NOT NULL AND NOT po.known) AS cm, p.p_partkey IS NULL AS pm
  FROM raw_lineitems l
  LEFT JOIN po ON l.l_orderkey = po.o_orderkey
  LEFT JOIN raw_products p ON l.l_partkey = p.p_partkey
)
SELECT 'order missing' AS issue, count(*) AS line_count, sum(l_extendedprice) AS gross_total FROM t WHERE om HAVING count(*) > 0
UNION ALL
SELECT 'customer missing', count(*), sum(l_extendedprice) FROM t WHERE cm HAVING count(*) > 0
UNION ALL
SELECT 'product missing', count(*), sum(l_extendedprice) FROM t WHERE pm HAVING count(*) > 0
