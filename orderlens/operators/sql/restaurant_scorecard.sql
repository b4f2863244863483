WITH g AS (SELECT restaurant_id, count(*) AS orders, count(*) FILTER (WHERE status = 'canceled') AS canceled_orders,
    coalesce(sum(total_amount) FILTER (WHERE delivered_ts IS NOT NULL), 0) - coalesce(sum(promo_discount) FILTER (WHERE delivered_ts IS NOT NULL), 0) AS net,
    sum((CASE WHEN date_diff('microsecond', created_ts, delivered_ts) < 0 THEN -((-date_diff('microsecond', created_ts, delivered_ts) + 300000) // 600000) ELSE (date_diff('microsecond', created_ts, delivered_ts) + 300000) // 600000 END)) AS s, count(delivered_ts) AS nd
  FROM delivery_orders WHERE restaurant_id IS NOT NULL GROUP BY restaurant_id)
SELECT restaurant_id, orders, canceled_orders, (CASE WHEN CAST(orders AS HUGEINT) = 0 THEN NULL ELSE sign(CAST(canceled_orders AS HUGEINT)) * sign(CAST(orders AS HUGEINT)) * ((2 * abs(CAST(canceled_orders AS HUGEINT)) * 1000 + abs(CAST(orders AS HUGEINT))) // (2 * abs(CAST(orders AS HUGEINT)))) END)::DOUBLE / 1000 AS cancel_rate, CAST(net AS DOUBLE) AS delivered_net_gmv,
  (CASE WHEN CAST(100 * nd AS HUGEINT) = 0 THEN NULL ELSE sign(CAST(s AS HUGEINT)) * sign(CAST(100 * nd AS HUGEINT)) * ((2 * abs(CAST(s AS HUGEINT)) * 100 + abs(CAST(100 * nd AS HUGEINT))) // (2 * abs(CAST(100 * nd AS HUGEINT)))) END)::DOUBLE / 100 AS avg_delivery_time FROM g
