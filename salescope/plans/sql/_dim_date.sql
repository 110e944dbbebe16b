SELECT order_date, CAST(year(order_date) AS INTEGER) AS year, CAST(quarter(order_date) AS INTEGER) AS quarter,
       CAST(month(order_date) AS INTEGER) AS month, strftime(order_date, '%b') AS month_name,
       CAST(day(order_date) AS INTEGER) AS day,
       CAST(date_trunc('month', order_date) AS DATE) AS month_start,
       CAST(date_trunc('quarter', order_date) AS DATE) AS quarter_start,
       'Q' || CAST(quarter(order_date) AS VARCHAR) AS quarter_label
FROM (SELECT DISTINCT o_orderdate AS order_date FROM raw_orders)
