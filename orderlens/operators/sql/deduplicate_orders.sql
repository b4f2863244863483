SELECT order_id, user_id, restaurant_id, created_ts, assigned_ts, picked_up_ts, delivered_ts, canceled_ts, status, cancel_reason, total_amount, delivery_fee, promo_discount, updated_ts FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_ts DESC,
    user_id DESC NULLS LAST, restaurant_id DESC NULLS LAST, created_ts DESC NULLS LAST, assigned_ts DESC NULLS LAST, picked_up_ts DESC NULLS LAST, delivered_ts DESC NULLS LAST, canceled_ts DESC NULLS LAST, status DESC NULLS LAST, cancel_reason DESC NULLS LAST, total_amount DESC NULLS LAST, delivery_fee DESC NULLS LAST, promo_discount DESC NULLS LAST) AS rn
  FROM delivery_orders) WHERE rn = 1
