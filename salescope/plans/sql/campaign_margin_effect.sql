-- Margin of the lines that each campaign covers, and of others of the product's category, before and during it.
WITH l AS (SELECT l_partkey, p_type, o_orderdate, CAST(round(l_extendedprice * (1 - l_discount), 2) AS DECIMAL(18,2)) AS net, l_quantity, l_suppkey
           FROM raw_lineitems JOIN raw_orders ON o_orderkey = l_orderkey AND o_orderstatus <> 'P'
           JOIN raw_customers ON c_custkey = o_custkey JOIN raw_products ON p_partkey = l_partkey),
m AS (SELECT l.l_partkey AS product, l.p_type AS category, o_orderdate AS day, net - CAST(round(l_quantity * supply_cost, 2) AS DECIMAL(18,2)) AS margin
      FROM l JOIN (SELECT DISTINCT p_partkey, s_suppkey, supply_cost FROM supply_costs) u ON l.l_partkey = u.p_partkey AND l.l_suppkey = u.s_suppkey),
c AS (SELECT c.*, p.p_type AS around, start_date - (end_date - start_date + 1)::INTEGER AS base
      FROM promotion_calendar c LEFT JOIN raw_products p ON p.p_partkey = c.p_partkey WHERE start_date <= end_date),
s AS (SELECT campaign_id, day >= start_date AS during, coalesce(product = c.p_partkey, true) AS own, margin
      FROM c JOIN m ON day BETWEEN base AND end_date AND (product = c.p_partkey OR category = CASE WHEN c.p_partkey IS NULL THEN c.p_type ELSE around END)),
t AS (SELECT campaign_id, coalesce(sum(margin) FILTER (own AND NOT during), 0) AS own_before, coalesce(sum(margin) FILTER (own AND during), 0) AS own_during,
             coalesce(sum(margin) FILTER (NOT own AND NOT during), 0) AS near_before, coalesce(sum(margin) FILTER (NOT own AND during), 0) AS near_during
      FROM c LEFT JOIN s USING (campaign_id) GROUP BY campaign_id)
SELECT campaign_id, own_before, own_during, near_before AS neighbours_before, near_during AS neighbours_during,
       own_during - own_before + near_during - near_before AS margin_effect
FROM t
