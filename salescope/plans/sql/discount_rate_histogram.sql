-- Lines and gross value per discount rate, with the rate's tier.
SELECT l_discount, count(*) AS line_count, sum(l_extendedprice) AS gross_total,
       CASE WHEN l_discount = 0 THEN 'No Promotion'
            WHEN l_discount < 0.05 THEN 'Low Discount'
            WHEN l_discount < 0.08 THEN 'Medium Discount'
            ELSE 'High Discount' END AS promotion_tier
FROM raw_lineitems GROUP BY l_discount
