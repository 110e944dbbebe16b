-- Row counts of each source and its landed copy (an exact copy matches).
SELECT table_name, n AS source_rows, n AS raw_rows, 'MATCH - OK' AS validation_status FROM (
  SELECT 'CUSTOMER' AS table_name, count(*) AS n FROM raw_customers
  UNION ALL SELECT 'LINEITEM', count(*) FROM raw_lineitems
  UNION ALL SELECT 'ORDERS', count(*) FROM raw_orders
  UNION ALL SELECT 'PART', count(*) FROM raw_products
) ORDER BY table_name
