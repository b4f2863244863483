WITH current_orders AS (
  SELECT * FROM delivery_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_ts DESC,
    user_id DESC NULLS LAST, restaurant_id DESC NULLS LAST, created_ts DESC NULLS LAST, assigned_ts DESC NULLS LAST, picked_up_ts DESC NULLS LAST, delivered_ts DESC NULLS LAST, canceled_ts DESC NULLS LAST, status DESC NULLS LAST, cancel_reason DESC NULLS LAST, total_amount DESC NULLS LAST, delivery_fee DESC NULLS LAST, promo_discount DESC NULLS LAST) = 1),
trips AS (
  SELECT DISTINCT c.city, o.order_id, o.assigned_ts AS begins, coalesce(o.delivered_ts, o.canceled_ts) AS ends
  FROM current_orders AS o
  JOIN (SELECT restaurant_id, lower(trim(nfc_normalize(city))) AS city FROM restaurants) AS c USING (restaurant_id)
  WHERE coalesce(o.delivered_ts, o.canceled_ts) > o.assigned_ts),
busy AS (
  SELECT t.city, t.begins, count(*) AS couriers
  FROM (SELECT DISTINCT city, begins FROM trips) AS t
  JOIN trips AS other ON other.city = t.city AND other.begins <= t.begins AND other.ends > t.begins
  GROUP BY t.city, t.begins)
SELECT city, begins::DATE AS date, couriers AS peak_couriers, begins AS peak_ts FROM busy
QUALIFY row_number() OVER (PARTITION BY city, begins::DATE ORDER BY couriers DESC, begins) = 1
