SELECT o.order_id, o.user_id FROM delivery_orders AS o
WHERE o.user_id IS NULL OR NOT EXISTS (SELECT 1 FROM app_users AS u WHERE u.user_id = o.user_id)
