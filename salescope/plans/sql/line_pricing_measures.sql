-- Every raw line priced and tiered.
SELECT l_orderkey, l_linenumber, l_extendedprice, l_discount,
       CAST(ROUND(l_extendedprice * (1 - l_discount), 2) AS DECIMAL(18,2)) AS net_revenue,
       CAST(ROUND(l_extendedprice * l_discount, 2) AS DECIMAL(18,2)) AS discount_amount,
       CASE WHEN l_discount = 0 THEN 'No Promotion'
            WHEN l_discount < 0.05 THEN 'Low Discount'
            WHEN l_discount < 0.08 THEN 'Medium Discount'
            ELSE 'High Discount' END AS promotion_tier
FROM raw_lineitems
