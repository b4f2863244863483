SELECT user_id, min(created_ts) AS first_order_ts, max(created_ts) AS last_order_ts, count(*) AS orders,
  count(*) FILTER (WHERE status = 'delivered') AS delivered_orders,
  CAST(coalesce(sum(total_amount) FILTER (WHERE delivered_ts IS NOT NULL), 0) - coalesce(sum(promo_discount) FILTER (WHERE delivered_ts IS NOT NULL), 0) AS DOUBLE) AS net_spend,
  CAST(min(created_ts) AS DATE) AS cohort_date
FROM delivery_orders WHERE user_id IS NOT NULL GROUP BY user_id
