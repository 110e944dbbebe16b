SELECT l.l_orderkey AS order_id, l.l_partkey AS product_id, o.o_custkey AS customer_id,
       o.o_orderdate AS order_date, l.l_quantity AS quantity, l.l_extendedprice AS gross_revenue,
       l.l_discount AS discount_rate,
       CAST(ROUND(l.l_extendedprice * (1 - l.l_discount), 2) AS DECIMAL(18,2)) AS net_revenue,
       CAST(ROUND(l.l_extendedprice * l.l_discount, 2) AS DECIMAL(18,2)) AS discount_amount,
       l.l_shipmode AS ship_mode,
       CASE WHEN l.l_discount = 0 THEN 'No Promotion'
            WHEN l.l_discount < 0.05 THEN 'Low Discount'
            WHEN l.l_discount < 0.08 THEN 'Medium Discount'
            ELSE 'High Discount' END AS promotion_tier
FROM raw_orders o JOIN raw_lineitems l ON o.o_orderkey = l.l_orderkey
WHERE o.o_orderstatus <> 'P'
