SELECT o.order_id, o.restaurant_id FROM delivery_orders AS o
WHERE o.restaurant_id IS NULL OR NOT EXISTS (SELECT 1 FROM restaurants AS r WHERE r.restaurant_id = o.restaurant_id)
