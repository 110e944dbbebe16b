-- Net revenue less supply cost per promotion tier, over lines with both.
WITH l AS (SELECT l.l_suppkey, l.l_partkey, l.l_quantity AS q,
                  CAST(round(l.l_extendedprice * (1 - l.l_discount), 2) AS DECIMAL(18,2)) AS net,
                  CASE WHEN l.l_discount = 0 THEN 'No Promotion' WHEN l.l_discount < 0.05 THEN 'Low Discount'
                       WHEN l.l_discount < 0.08 THEN 'Medium Discount' ELSE 'High Discount' END AS promotion_tier
           FROM raw_lineitems l JOIN raw_orders o ON o.o_orderkey = l.l_orderkey AND o.o_orderstatus <> 'P'
           JOIN raw_customers ON c_custkey = o.o_custkey JOIN raw_products p ON p.p_partkey = l.l_partkey),
u AS (SELECT DISTINCT p_partkey, s_suppkey, supply_cost FROM supply_costs),
c AS (SELECT promotion_tier, net, CAST(round(q * supply_cost, 2) AS DECIMAL(18,2)) AS cost
      FROM l LEFT JOIN u ON l.l_partkey = u.p_partkey AND l.l_suppkey = u.s_suppkey),
t AS (SELECT promotion_tier, count(net + cost) AS costed_lines, count(*) - count(net + cost) AS uncosted_lines,
             sum(net) FILTER (WHERE cost IS NOT NULL) AS revenue, sum(cost) FILTER (WHERE net IS NOT NULL) AS cost
      FROM c GROUP BY promotion_tier)
SELECT promotion_tier, costed_lines, uncosted_lines, revenue AS total_net_revenue, cost AS total_supply_cost,
       revenue - cost AS gross_margin, {{ratio:(revenue - cost) * 100|revenue}} AS margin_pct
FROM t
