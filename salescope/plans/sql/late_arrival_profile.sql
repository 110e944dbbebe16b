-- How late headers load relative to their order date, per order month.
WITH d AS (
  SELECT CAST(date_trunc('month', o_orderdate) AS DATE) AS order_month,
         date_diff('day', o_orderdate, CAST(o_loaded_at AS DATE)) AS lag_days
  FROM raw_orders WHERE o_orderdate IS NOT NULL
)
SELECT order_month, count(*) AS header_rows, count(*) FILTER (WHERE lag_days > 7) AS late_rows,
       max(lag_days) AS max_lag_days
FROM d GROUP BY order_month
