WITH arpu AS (
  SELECT city, category, active_users, (CASE WHEN CAST(100 * active_users AS HUGEINT) = 0 THEN NULL ELSE sign(CAST(CAST((net) * 100 AS HUGEINT) AS HUGEINT)) * sign(CAST(100 * active_users AS HUGEINT)) * ((2 * abs(CAST(CAST((net) * 100 AS HUGEINT) AS HUGEINT)) * 100 + abs(CAST(100 * active_users AS HUGEINT))) // (2 * abs(CAST(100 * active_users AS HUGEINT)))) END)::DOUBLE / 100 AS arpu
  FROM (SELECT r.city, r.category, count(DISTINCT o.user_id) AS active_users,
          sum(o.total_amount) - coalesce(sum(o.promo_discount), 0) AS net
        FROM delivery_orders AS o JOIN restaurants AS r ON o.restaurant_id = r.restaurant_id
        WHERE o.status = 'delivered' GROUP BY r.city, r.category))
SELECT * FROM arpu
