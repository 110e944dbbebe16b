-- One-row profile of the order headers.
SELECT count(*) AS total_rows, count(o_orderkey) AS order_key_count, count(o_custkey) AS cust_key_count,
       count(o_totalprice) AS price_count, count(o_orderdate) AS date_count,
       sum(CASE WHEN o_totalprice <= 0 THEN 1 ELSE 0 END) AS negative_prices,
       min(o_orderdate) AS earliest_order, max(o_orderdate) AS latest_order,
       count(DISTINCT year(o_orderdate)) AS years_of_data,
       (SELECT count(*) FROM (SELECT o_orderkey FROM raw_orders WHERE o_orderkey IS NOT NULL
                               GROUP BY o_orderkey HAVING count(*) > 1)) AS duplicate_keys
FROM raw_orders
