-- Latest loaded version of each order header.
SELECT * FROM raw_orders
QUALIFY row_number() OVER (PARTITION BY o_orderkey ORDER BY o_loaded_at DESC) = 1
