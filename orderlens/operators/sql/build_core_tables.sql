WITH current_orders AS (
  SELECT * FROM delivery_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_ts DESC,
    user_id DESC NULLS LAST, restaurant_id DESC NULLS LAST, created_ts DESC NULLS LAST, assigned_ts DESC NULLS LAST, picked_up_ts DESC NULLS LAST, delivered_ts DESC NULLS LAST, canceled_ts DESC NULLS LAST, status DESC NULLS LAST, cancel_reason DESC NULLS LAST, total_amount DESC NULLS LAST, delivery_fee DESC NULLS LAST, promo_discount DESC NULLS LAST) = 1),
u AS (
  SELECT * FROM app_users
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY signup_ts DESC, city DESC NULLS LAST) = 1),
r AS (
  SELECT restaurant_id, lower(trim(nfc_normalize(city))) AS city, category FROM restaurants
  QUALIFY row_number() OVER (PARTITION BY restaurant_id ORDER BY lower(trim(nfc_normalize(city))) DESC, category DESC NULLS LAST) = 1)
SELECT o.order_id, o.user_id, o.restaurant_id, o.created_ts, o.status,
  u.signup_ts, u.city AS user_city, r.city AS restaurant_city, r.category
FROM current_orders AS o JOIN u USING (user_id) JOIN r USING (restaurant_id)
