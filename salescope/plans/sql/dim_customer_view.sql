-- Customer dimension.
SELECT c_custkey AS customer_id, c_name AS customer_name, c_mktsegment AS market_segment, c_nationkey AS nation_id
FROM raw_customers
