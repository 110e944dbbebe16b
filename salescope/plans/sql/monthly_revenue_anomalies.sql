-- Monthly revenue z-scores against all months, classified on the unrounded score.
WITH sales AS ({{sales_enriched}}),
monthly AS (
  SELECT order_month, SUM(net_revenue) AS monthly_revenue FROM sales GROUP BY order_month
),
scored AS (
  SELECT order_month, monthly_revenue,
         AVG(monthly_revenue::DOUBLE) OVER () AS avg_revenue,
         STDDEV_SAMP(monthly_revenue::DOUBLE) OVER () AS sd
  FROM monthly
),
z AS (
  SELECT *, CASE WHEN sd <> 0 THEN (monthly_revenue::DOUBLE - avg_revenue) / sd END AS z FROM scored
)
SELECT order_month, monthly_revenue, avg_revenue, ROUND(z, 2) AS z_score,
       CASE WHEN abs(z) > 2 THEN 'ANOMALY - Investigate'
            WHEN abs(z) > 1 THEN 'WARNING - Monitor'
            ELSE 'Normal' END AS kpi_status
FROM z ORDER BY order_month NULLS LAST
