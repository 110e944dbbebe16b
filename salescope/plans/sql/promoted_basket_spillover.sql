-- Revenue of an unpromoted line in orders with and without a promoted line, per segment.
WITH sales AS ({{sales_enriched}}),
o AS (SELECT *, coalesce(discount_rate > 0, false) AS promo,
             bool_or(coalesce(discount_rate > 0, false)) OVER (PARTITION BY market_segment, order_id) AS has_promo
      FROM sales),
a AS (SELECT market_segment, count(DISTINCT order_id) FILTER (WHERE has_promo) AS promoted_orders,
             count(DISTINCT order_id) FILTER (WHERE NOT has_promo) AS plain_orders,
             sum(net_revenue) FILTER (WHERE has_promo AND NOT promo) AS sp,
             count(net_revenue) FILTER (WHERE has_promo AND NOT promo) AS lp,
             sum(net_revenue) FILTER (WHERE NOT has_promo) AS sn, count(net_revenue) FILTER (WHERE NOT has_promo) AS ln
      FROM o GROUP BY market_segment)
SELECT market_segment, promoted_orders, plain_orders,
       {{ratio:sp|lp}} AS plain_line_revenue_beside_promotion,
       {{ratio:sn|ln}} AS plain_line_revenue_without_promotion,
       {{ratio:(sp * ln - sn * lp) * 100|lp * sn}} AS halo_pct
FROM a
