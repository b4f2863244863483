WITH current_orders AS (
  SELECT * FROM delivery_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_ts DESC,
    user_id DESC NULLS LAST, restaurant_id DESC NULLS LAST, created_ts DESC NULLS LAST, assigned_ts DESC NULLS LAST, picked_up_ts DESC NULLS LAST, delivered_ts DESC NULLS LAST, canceled_ts DESC NULLS LAST, status DESC NULLS LAST, cancel_reason DESC NULLS LAST, total_amount DESC NULLS LAST, delivery_fee DESC NULLS LAST, promo_discount DESC NULLS LAST) = 1)
SELECT o.order_id, o.user_id, o.created_ts, a.ab_group, a.assigned_ts AS arm_since
FROM current_orders AS o
LEFT JOIN ab_assignments AS a ON a.user_id = o.user_id AND a.assigned_ts <= o.created_ts
QUALIFY row_number() OVER (PARTITION BY o.order_id ORDER BY a.assigned_ts DESC NULLS LAST, a.ab_group DESC NULLS LAST) = 1
