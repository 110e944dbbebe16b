-- Orders opened per month and the days from first open to first fulfilled event.
WITH ev AS (SELECT DISTINCT * FROM order_status_events),
w AS (SELECT *, upper(trim(new_status)) AS s,
             min(event_time) FILTER (WHERE upper(trim(new_status)) = 'O') OVER (PARTITION BY o_orderkey) AS t_open FROM ev),
p AS (SELECT o_orderkey, min(t_open) AS t_open, min(event_time) FILTER (WHERE s = 'F' AND event_time > t_open) AS t_done
      FROM w GROUP BY o_orderkey),
d AS (SELECT *, CASE WHEN t_done > t_open THEN epoch_us(t_done - t_open) / 86400000000.0 END AS days
      FROM p WHERE t_open IS NOT NULL)
SELECT CAST(date_trunc('month', t_open) AS DATE) AS open_month, count(*) AS orders_opened,
       count(days) AS orders_fulfilled, {{ratio:count(days) * 100|count(*)}} AS fulfilled_pct,
       avg(days) AS mean_days_to_fulfil, max(days) AS max_days_to_fulfil
FROM d GROUP BY 1
