-- Current status of every order: newest status event, else the latest header.
WITH base AS (
  SELECT * FROM raw_orders QUALIFY row_number() OVER (PARTITION BY o_orderkey ORDER BY o_loaded_at DESC) = 1
),
ev AS (
  SELECT * FROM (SELECT DISTINCT * FROM order_status_events)
  WHERE new_status IS NOT NULL AND o_orderkey IN (SELECT o_orderkey FROM base)
  QUALIFY row_number() OVER (PARTITION BY o_orderkey ORDER BY event_time DESC, event_id DESC) = 1
)
SELECT b.o_orderkey, coalesce(e.new_status, CASE WHEN e.o_orderkey IS NULL THEN b.o_orderstatus END) AS current_status,
       e.event_time AS status_time, CASE WHEN e.o_orderkey IS NULL THEN 'header' ELSE 'event' END AS status_source
FROM base b LEFT JOIN ev e ON b.o_orderkey = e.o_orderkey
