WITH g AS (SELECT r.city, strftime(o.created_ts, '%m') AS month, strftime(o.created_ts, '%Y') AS year,
    count(DISTINCT o.user_id) AS u, sum(o.total_amount) - coalesce(sum(o.promo_discount), 0) AS net
  FROM delivery_orders AS o JOIN restaurants AS r ON o.restaurant_id = r.restaurant_id
  WHERE o.delivered_ts IS NOT NULL GROUP BY 1, 2, 3)
SELECT city, month, year, u AS active_users, CAST(net AS DOUBLE) AS net_gmv, (CASE WHEN CAST(100 * u AS HUGEINT) = 0 THEN NULL ELSE sign(CAST(CAST((net) * 100 AS HUGEINT) AS HUGEINT)) * sign(CAST(100 * u AS HUGEINT)) * ((2 * abs(CAST(CAST((net) * 100 AS HUGEINT) AS HUGEINT)) * 1000 + abs(CAST(100 * u AS HUGEINT))) // (2 * abs(CAST(100 * u AS HUGEINT)))) END)::DOUBLE / 1000 AS arpu FROM g
