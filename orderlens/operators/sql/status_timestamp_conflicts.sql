SELECT order_id, status, delivered_ts IS NOT NULL AS has_delivered_ts, canceled_ts IS NOT NULL AS has_canceled_ts
FROM delivery_orders
WHERE (status = 'delivered' AND (delivered_ts IS NULL OR canceled_ts IS NOT NULL))
   OR (status = 'canceled' AND (canceled_ts IS NULL OR delivered_ts IS NOT NULL))
