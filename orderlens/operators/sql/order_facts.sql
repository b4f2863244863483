SELECT o.order_id, o.user_id, o.restaurant_id, r.city, r.category, o.created_ts, o.status,
  CAST((CASE WHEN date_diff('microsecond', o.created_ts, o.assigned_ts) < 0 THEN -((-date_diff('microsecond', o.created_ts, o.assigned_ts) + 300000) // 600000) ELSE (date_diff('microsecond', o.created_ts, o.assigned_ts) + 300000) // 600000 END) AS DOUBLE) / 100 AS assign_minutes,
  CAST((CASE WHEN date_diff('microsecond', o.created_ts, o.delivered_ts) < 0 THEN -((-date_diff('microsecond', o.created_ts, o.delivered_ts) + 300000) // 600000) ELSE (date_diff('microsecond', o.created_ts, o.delivered_ts) + 300000) // 600000 END) AS DOUBLE) / 100 AS delivery_minutes,
  o.total_amount - o.promo_discount AS net_amount,
  CAST(CASE WHEN o.promo_discount > 0 THEN 1 ELSE 0 END AS INTEGER) AS is_promo
FROM delivery_orders AS o LEFT JOIN restaurants AS r ON o.restaurant_id = r.restaurant_id
