-- Times in minutes are rounded from microseconds: 600,000 are a hundredth of a minute.
SELECT order_id, user_id, ab_group, created_ts,
  round(date_diff('microsecond', created_ts, assigned_ts) / 600000) / 100 AS assign_minutes, assigned_ts,
  CASE status WHEN 'delivered' THEN round(date_diff('microsecond', created_ts, delivered_ts) / 600000) / 100 END AS delivery_minutes, delivered_ts,
  canceled_ts, total_amount, delivery_fee, promo_discount, coalesce(promo_discount > 0, false)::INTEGER AS is_promo,
  total_amount + delivery_fee - promo_discount AS order_gmv, status
FROM (SELECT user_id, ab_group FROM ab_assignments) JOIN delivery_orders USING (user_id)
