WITH paired AS (
  SELECT ab_group, user_id, status = 'delivered' AS is_delivered, status = 'canceled' AS is_canceled, promo_discount > 0 AS has_promo,
    100 * (total_amount + delivery_fee - promo_discount) AS cents,
    round(date_diff('microsecond', created_ts, assigned_ts) / 600000) AS until_assigned,
    round(date_diff('microsecond', created_ts, delivered_ts) / 600000) AS until_delivered
  FROM (SELECT user_id, ab_group FROM ab_assignments) JOIN delivery_orders USING (user_id))
SELECT ab_group, count(DISTINCT user_id) AS users_with_orders, count(*) AS created_orders,
  count_if(is_delivered) AS orders_delivered, count_if(is_canceled) AS orders_canceled,
  count_if(is_delivered) / count(*) AS delivered_rate, count_if(is_canceled) / count(*) AS cancel_rate,
  sum(cents)::DOUBLE / 100 AS total_gmv,
  count_if(has_promo) AS orders_with_promo, round(10000 * count_if(has_promo) / count(*)) / 10000 AS promo_orders_share,
  round(sum(cents) / count(cents)) / 100 AS aov,
  round(avg(until_assigned)) / 100 AS avg_assign_minutes,
  round(avg(until_delivered) FILTER (is_delivered)) / 100 AS avg_delivery_minutes
FROM paired GROUP BY ab_group
