-- Headers with their current status, then uploads of other orders.
WITH h AS (SELECT * FROM raw_orders QUALIFY row_number() OVER (PARTITION BY o_orderkey ORDER BY o_loaded_at DESC) = 1),
s AS ({{order_status_apply}}),
u AS ({{upload_ingest}}),
book AS (
  SELECT h.o_orderkey AS order_key, 'header' AS source, o_custkey AS customer_key, current_status AS status, o_orderdate AS order_date, o_totalprice AS total_price
  FROM h JOIN s ON s.o_orderkey = h.o_orderkey
  UNION ALL
  SELECT order_key, 'upload', customer_key, order_status, order_date, total_price FROM u WHERE order_key NOT IN (SELECT o_orderkey FROM raw_orders)
)
SELECT order_key, source, customer_key, coalesce(customer_key IN (SELECT c_custkey FROM raw_customers), false) AS customer_known,
       nullif(upper(trim(status)), '') AS order_status, order_date, total_price
FROM book
