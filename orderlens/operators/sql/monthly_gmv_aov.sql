WITH g AS (SELECT CAST(date_trunc('month', CAST(created_ts AS DATE)) AS DATE) AS order_month, count(*) AS n, sum(total_amount) - coalesce(sum(promo_discount), 0) AS net
  FROM delivery_orders WHERE delivered_ts IS NOT NULL GROUP BY 1)
SELECT order_month, n AS month_orders, CAST(net AS DOUBLE) AS net_month_gmv, (CASE WHEN CAST(100 * n AS HUGEINT) = 0 THEN NULL ELSE sign(CAST(CAST((net) * 100 AS HUGEINT) AS HUGEINT)) * sign(CAST(100 * n AS HUGEINT)) * ((2 * abs(CAST(CAST((net) * 100 AS HUGEINT) AS HUGEINT)) * 100 + abs(CAST(100 * n AS HUGEINT))) // (2 * abs(CAST(100 * n AS HUGEINT)))) END)::DOUBLE / 100 AS month_aov FROM g
