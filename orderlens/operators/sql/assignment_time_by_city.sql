WITH g AS (SELECT r.city, count(*) AS n, sum(CAST(date_diff('microsecond', o.created_ts, o.assigned_ts) AS HUGEINT)) AS s
  FROM delivery_orders AS o JOIN restaurants AS r ON o.restaurant_id = r.restaurant_id
  WHERE o.assigned_ts IS NOT NULL AND o.delivered_ts IS NOT NULL GROUP BY r.city)
SELECT city, (CASE WHEN CAST(60000000 * n AS HUGEINT) = 0 THEN NULL ELSE sign(CAST(s AS HUGEINT)) * sign(CAST(60000000 * n AS HUGEINT)) * ((2 * abs(CAST(s AS HUGEINT)) * 100 + abs(CAST(60000000 * n AS HUGEINT))) // (2 * abs(CAST(60000000 * n AS HUGEINT)))) END)::DOUBLE / 100 AS assignment_time_minutes FROM g
