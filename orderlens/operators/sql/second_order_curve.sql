WITH current_orders AS (
  SELECT * FROM delivery_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_ts DESC,
    user_id DESC NULLS LAST, restaurant_id DESC NULLS LAST, created_ts DESC NULLS LAST, assigned_ts DESC NULLS LAST, picked_up_ts DESC NULLS LAST, delivered_ts DESC NULLS LAST, canceled_ts DESC NULLS LAST, status DESC NULLS LAST, cancel_reason DESC NULLS LAST, total_amount DESC NULLS LAST, delivery_fee DESC NULLS LAST, promo_discount DESC NULLS LAST) = 1),
numbered AS (
  SELECT user_id, created_ts::DATE AS date, row_number() OVER (PARTITION BY user_id ORDER BY created_ts, order_id) AS n,
    max(created_ts::DATE) OVER () AS latest
  FROM current_orders WHERE user_id IS NOT NULL),
waits AS (
  SELECT user_id, max(date) FILTER (n = 2) IS NOT NULL AS finished,
    coalesce(max(date) FILTER (n = 2), max(latest)) - min(date) AS day
  FROM numbered GROUP BY user_id),
days AS (SELECT DISTINCT day FROM waits WHERE finished),
counted AS (
  SELECT d.day, count(*) AS users_at_risk, count(*) FILTER (w.finished AND w.day = d.day) AS second_orders
  FROM days AS d JOIN waits AS w ON w.day >= d.day GROUP BY d.day)
SELECT day, users_at_risk, second_orders,
  1 - product(1 - second_orders / users_at_risk) OVER (ORDER BY day) AS ordered_share
FROM counted
