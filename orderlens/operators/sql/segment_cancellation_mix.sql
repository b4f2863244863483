WITH mix AS (
  SELECT city, category, canceled_orders, (CASE WHEN CAST(sum(canceled_orders) OVER (PARTITION BY city) AS HUGEINT) = 0 THEN NULL ELSE sign(CAST(canceled_orders AS HUGEINT)) * sign(CAST(sum(canceled_orders) OVER (PARTITION BY city) AS HUGEINT)) * ((2 * abs(CAST(canceled_orders AS HUGEINT)) * 100 + abs(CAST(sum(canceled_orders) OVER (PARTITION BY city) AS HUGEINT))) // (2 * abs(CAST(sum(canceled_orders) OVER (PARTITION BY city) AS HUGEINT)))) END)::DOUBLE / 100 AS cancellation_share_by_category
  FROM (SELECT r.city, r.category, count(*) AS canceled_orders
        FROM delivery_orders AS o JOIN restaurants AS r ON o.restaurant_id = r.restaurant_id
        WHERE o.status = 'canceled' GROUP BY r.city, r.category))
SELECT * FROM mix
