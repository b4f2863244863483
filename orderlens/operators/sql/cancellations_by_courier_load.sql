WITH current_orders AS (
  SELECT * FROM delivery_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_ts DESC,
    user_id DESC NULLS LAST, restaurant_id DESC NULLS LAST, created_ts DESC NULLS LAST, assigned_ts DESC NULLS LAST, picked_up_ts DESC NULLS LAST, delivered_ts DESC NULLS LAST, canceled_ts DESC NULLS LAST, status DESC NULLS LAST, cancel_reason DESC NULLS LAST, total_amount DESC NULLS LAST, delivery_fee DESC NULLS LAST, promo_discount DESC NULLS LAST) = 1),
placed AS (
  SELECT DISTINCT c.city, o.order_id, o.created_ts, o.status = 'canceled' AS canceled,
    o.assigned_ts AS begins, coalesce(o.delivered_ts, o.canceled_ts) AS ends
  FROM current_orders AS o
  JOIN (SELECT restaurant_id, lower(trim(nfc_normalize(city))) AS city FROM restaurants) AS c USING (restaurant_id)),
loads AS (
  SELECT p.city, p.order_id, p.canceled, count(other.order_id) AS busy_couriers
  FROM placed AS p
  LEFT JOIN placed AS other ON other.city = p.city AND other.begins <= p.created_ts AND other.ends > p.created_ts
    AND other.order_id != p.order_id
  GROUP BY ALL)
SELECT city, busy_couriers, count(*) AS orders, count(*) FILTER (canceled) AS canceled_orders,
  (count(*) FILTER (canceled) * 2000 + count(*)) // (count(*) * 2) / 1000 AS cancel_rate
FROM loads GROUP BY city, busy_couriers
