-- Monthly revenue now against revenue from rows loaded before the cutoff.
WITH sales AS ({{sales_enriched}}),
now_m AS (SELECT order_month, sum(net_revenue) AS r FROM sales WHERE order_month IS NOT NULL GROUP BY 1),
early AS (
  SELECT CAST(date_trunc('month', o.o_orderdate) AS DATE) AS order_month,
         sum(CAST(ROUND(l.l_extendedprice * (1 - l.l_discount), 2) AS DECIMAL(18,2))) AS r
  FROM raw_orders o
  JOIN raw_customers c ON o.o_custkey = c.c_custkey
  JOIN raw_lineitems l ON o.o_orderkey = l.l_orderkey
  JOIN raw_products p ON l.l_partkey = p.p_partkey
  WHERE o.o_orderstatus <> 'P' AND o.o_loaded_at < TIMESTAMP '2025-01-01 00:00:00'
    AND l.l_loaded_at < TIMESTAMP '2025-01-01 00:00:00' AND o.o_orderdate IS NOT NULL
  GROUP BY 1
)
SELECT order_month, coalesce(e.r, 0) AS revenue_at_cutoff, coalesce(n.r, 0) AS revenue_now,
       coalesce(n.r, 0) - coalesce(e.r, 0) AS restated_amount
FROM now_m n FULL OUTER JOIN early e USING (order_month)
