-- Lead times and late receipts per fulfilment channel and order year.
WITH h AS (
  SELECT o_orderkey, o_orderdate FROM raw_orders
  QUALIFY row_number() OVER (PARTITION BY o_orderkey ORDER BY o_loaded_at DESC) = 1
),
j AS (SELECT l.*, h.o_orderdate FROM raw_lineitems l JOIN h ON l.l_orderkey = h.o_orderkey
      WHERE h.o_orderdate IS NOT NULL),
a AS (SELECT CAST(year(o_orderdate) AS INTEGER) AS order_year, l_shipmode AS ship_mode, count(*) AS line_count,
             avg(date_diff('day', o_orderdate, l_shipdate)) AS mean_days_to_ship,
             avg(date_diff('day', l_shipdate, l_receiptdate)) AS mean_days_in_transit,
             count(*) FILTER (WHERE l_receiptdate > l_commitdate) AS late,
             count(*) FILTER (WHERE l_receiptdate IS NOT NULL AND l_commitdate IS NOT NULL) AS known
      FROM j GROUP BY 1, 2)
SELECT order_year, ship_mode, line_count, mean_days_to_ship, mean_days_in_transit,
       {{ratio:late * 100|known}} AS late_receipt_pct
FROM a
