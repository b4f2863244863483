WITH current_orders AS (
  SELECT * FROM delivery_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_ts DESC,
    user_id DESC NULLS LAST, restaurant_id DESC NULLS LAST, created_ts DESC NULLS LAST, assigned_ts DESC NULLS LAST, picked_up_ts DESC NULLS LAST, delivered_ts DESC NULLS LAST, canceled_ts DESC NULLS LAST, status DESC NULLS LAST, cancel_reason DESC NULLS LAST, total_amount DESC NULLS LAST, delivery_fee DESC NULLS LAST, promo_discount DESC NULLS LAST) = 1),
roster AS (
  SELECT restaurant_id, lower(trim(nfc_normalize(city))) AS city FROM restaurants
  QUALIFY row_number() OVER (PARTITION BY restaurant_id ORDER BY lower(trim(nfc_normalize(city))) DESC) = 1),
months AS (
  SELECT city, date_trunc('month', created_ts)::DATE AS month, sum(total_amount - coalesce(promo_discount, 0))::DOUBLE AS net,
    count(DISTINCT user_id) AS users, count(*) AS orders
  FROM current_orders LEFT JOIN roster USING (restaurant_id)
  WHERE delivered_ts IS NOT NULL AND user_id IS NOT NULL GROUP BY ALL),
pairs AS (
  SELECT a.*, b.net AS net_0, b.users AS users_0, b.orders AS orders_0,
    CASE WHEN a.net <= 0 OR b.net <= 0 THEN NULL WHEN a.net = b.net THEN a.net ELSE (a.net - b.net) / ln(a.net / b.net) END AS l
  FROM months AS a JOIN months AS b ON a.city IS NOT DISTINCT FROM b.city AND b.month = a.month - INTERVAL 1 MONTH)
SELECT city, month, net AS net_gmv, net - net_0 AS change, l * ln(users / users_0) AS users_effect,
  l * ln((orders / users) / (orders_0 / users_0)) AS frequency_effect,
  l * ln((net / orders) / (net_0 / orders_0)) AS order_value_effect
FROM pairs
