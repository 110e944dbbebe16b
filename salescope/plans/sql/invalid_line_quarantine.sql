-- Lines failing a validation rule, with the first rule failed.
SELECT * FROM (
  SELECT *, CASE WHEN l_partkey IS NULL THEN 'missing product'
                 WHEN l_quantity IS NULL THEN 'missing quantity'
                 WHEN l_quantity <= 0 THEN 'non-positive quantity'
                 WHEN l_extendedprice IS NULL THEN 'missing price'
                 WHEN l_extendedprice <= 0 THEN 'non-positive price'
                 WHEN l_discount IS NULL THEN 'missing discount'
                 WHEN l_discount < 0 OR l_discount > 1 THEN 'discount out of range' END AS reason
  FROM raw_lineitems
) WHERE reason IS NOT NULL
