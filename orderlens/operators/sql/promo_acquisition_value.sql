WITH current_orders AS (
  SELECT * FROM delivery_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_ts DESC,
    user_id DESC NULLS LAST, restaurant_id DESC NULLS LAST, created_ts DESC NULLS LAST, assigned_ts DESC NULLS LAST, picked_up_ts DESC NULLS LAST, delivered_ts DESC NULLS LAST, canceled_ts DESC NULLS LAST, status DESC NULLS LAST, cancel_reason DESC NULLS LAST, total_amount DESC NULLS LAST, delivery_fee DESC NULLS LAST, promo_discount DESC NULLS LAST) = 1),
known AS (
  SELECT *, first_value(order_id) OVER w AS first_id, first_value(created_ts) OVER w AS first_ts, max(created_ts) OVER () AS latest
  FROM current_orders WHERE user_id IS NOT NULL
  WINDOW w AS (PARTITION BY user_id ORDER BY created_ts, order_id)),
users AS (
  SELECT user_id,
    coalesce(max(promo_discount) FILTER (order_id = first_id), 0) AS discount,
    count(*) FILTER (order_id <> first_id AND created_ts < first_ts + INTERVAL 720 HOUR) > 0 AS repeats,
    coalesce(sum(total_amount - coalesce(promo_discount, 0))
      FILTER (order_id <> first_id AND created_ts < first_ts + INTERVAL 720 HOUR AND delivered_ts IS NOT NULL), 0) AS revenue
  FROM known WHERE first_ts <= latest - INTERVAL 720 HOUR GROUP BY user_id)
SELECT CASE WHEN discount > 0 THEN 'promo' ELSE 'regular' END AS first_order, count(*) AS users,
  sum(discount)::DOUBLE AS first_discount, count(*) FILTER (repeats) AS repeat_users,
  ((2000 * count(*) FILTER (repeats) + count(*)) // (2 * count(*)))::DOUBLE / 1000 AS repeat_share,
  sum(revenue)::DOUBLE AS followup_revenue,
  (sign(sum(revenue)) * ((2 * abs(CAST(sum(revenue) * 100 AS HUGEINT)) + count(*)) // (2 * count(*))))::DOUBLE / 100 AS revenue_per_user
FROM users GROUP BY 1
