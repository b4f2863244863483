WITH rn AS (SELECT DISTINCT restaurant_id, lower(trim(nfc_normalize(city))) AS city, category FROM restaurants WHERE restaurant_id IS NOT NULL AND city IS NOT NULL),
mix AS (
  SELECT city, category, canceled_orders, (CASE WHEN CAST(sum(canceled_orders) OVER (PARTITION BY city) AS HUGEINT) = 0 THEN NULL ELSE sign(CAST(canceled_orders AS HUGEINT)) * sign(CAST(sum(canceled_orders) OVER (PARTITION BY city) AS HUGEINT)) * ((2 * abs(CAST(canceled_orders AS HUGEINT)) * 100 + abs(CAST(sum(canceled_orders) OVER (PARTITION BY city) AS HUGEINT))) // (2 * abs(CAST(sum(canceled_orders) OVER (PARTITION BY city) AS HUGEINT)))) END)::DOUBLE / 100 AS cancellation_share_by_category
  FROM (SELECT r.city, r.category, count(*) AS canceled_orders
        FROM delivery_orders AS o JOIN rn AS r ON o.restaurant_id = r.restaurant_id
        WHERE o.status = 'canceled' GROUP BY r.city, r.category)),
arpu AS (
  SELECT city, category, active_users, (CASE WHEN CAST(100 * active_users AS HUGEINT) = 0 THEN NULL ELSE sign(CAST(CAST((net) * 100 AS HUGEINT) AS HUGEINT)) * sign(CAST(100 * active_users AS HUGEINT)) * ((2 * abs(CAST(CAST((net) * 100 AS HUGEINT) AS HUGEINT)) * 100 + abs(CAST(100 * active_users AS HUGEINT))) // (2 * abs(CAST(100 * active_users AS HUGEINT)))) END)::DOUBLE / 100 AS arpu
  FROM (SELECT r.city, r.category, count(DISTINCT o.user_id) AS active_users,
          sum(o.total_amount) - coalesce(sum(o.promo_discount), 0) AS net
        FROM delivery_orders AS o JOIN rn AS r ON o.restaurant_id = r.restaurant_id
        WHERE o.status = 'delivered' GROUP BY r.city, r.category))
SELECT m.city AS normal_city, m.category, m.canceled_orders, m.cancellation_share_by_category, p.active_users, p.arpu
FROM mix AS m JOIN arpu AS p ON m.city = p.city AND m.category = p.category
