-- Five highest-revenue buyers per segment.
WITH sales AS ({{sales_enriched}}),
per AS (SELECT market_segment, customer_id, customer_name, sum(net_revenue) AS lifetime_revenue
        FROM sales GROUP BY 1, 2, 3),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY market_segment
                ORDER BY lifetime_revenue DESC NULLS LAST, customer_id, customer_name) AS INTEGER) AS position FROM per)
SELECT market_segment, position, customer_id, customer_name, lifetime_revenue FROM r WHERE position <= 5
