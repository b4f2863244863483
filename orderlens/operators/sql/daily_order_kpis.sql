WITH g AS (
  SELECT CAST(created_ts AS DATE) AS date, count(*) AS orders,
    count(*) FILTER (WHERE status = 'delivered') AS delivered_orders,
    count(*) FILTER (WHERE status = 'canceled') AS canceled_orders,
    count(DISTINCT user_id) AS active_users,
    count(*) FILTER (WHERE delivered_ts IS NOT NULL) AS delivered_rows,
    coalesce(sum(total_amount) FILTER (WHERE delivered_ts IS NOT NULL), 0)
      - coalesce(sum(promo_discount) FILTER (WHERE delivered_ts IS NOT NULL), 0) AS net
  FROM delivery_orders GROUP BY 1)
SELECT date, orders, delivered_orders, canceled_orders, active_users, delivered_rows, CAST(net AS DOUBLE) AS net_gmv,
  (CASE WHEN CAST(100 * delivered_rows AS HUGEINT) = 0 THEN NULL ELSE sign(CAST(CAST((net) * 100 AS HUGEINT) AS HUGEINT)) * sign(CAST(100 * delivered_rows AS HUGEINT)) * ((2 * abs(CAST(CAST((net) * 100 AS HUGEINT) AS HUGEINT)) * 100 + abs(CAST(100 * delivered_rows AS HUGEINT))) // (2 * abs(CAST(100 * delivered_rows AS HUGEINT)))) END)::DOUBLE / 100 AS aov
FROM g
