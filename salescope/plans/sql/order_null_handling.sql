-- Headers with required fields present, defaults filled into optional ones.
SELECT o_orderkey, o_custkey, coalesce(o_orderstatus, 'UNKNOWN') AS o_orderstatus, o_totalprice,
       o_orderdate, o_orderpriority, o_clerk, o_shippriority, coalesce(o_comment, '') AS o_comment,
       o_source, o_loaded_at
FROM raw_orders
WHERE o_orderkey IS NOT NULL AND o_custkey IS NOT NULL AND o_orderdate IS NOT NULL
