SELECT 'order_id' AS column_name, count(*) FILTER (WHERE order_id IS NULL) AS null_count, count(*) AS total_rows FROM delivery_orders
UNION ALL
SELECT 'user_id' AS column_name, count(*) FILTER (WHERE user_id IS NULL) AS null_count, count(*) AS total_rows FROM delivery_orders
UNION ALL
SELECT 'restaurant_id' AS column_name, count(*) FILTER (WHERE restaurant_id IS NULL) AS null_count, count(*) AS total_rows FROM delivery_orders
UNION ALL
SELECT 'created_ts' AS column_name, count(*) FILTER (WHERE created_ts IS NULL) AS null_count, count(*) AS total_rows FROM delivery_orders
UNION ALL
SELECT 'assigned_ts' AS column_name, count(*) FILTER (WHERE assigned_ts IS NULL) AS null_count, count(*) AS total_rows FROM delivery_orders
UNION ALL
SELECT 'picked_up_ts' AS column_name, count(*) FILTER (WHERE picked_up_ts IS NULL) AS null_count, count(*) AS total_rows FROM delivery_orders
UNION ALL
SELECT 'delivered_ts' AS column_name, count(*) FILTER (WHERE delivered_ts IS NULL) AS null_count, count(*) AS total_rows FROM delivery_orders
UNION ALL
SELECT 'canceled_ts' AS column_name, count(*) FILTER (WHERE canceled_ts IS NULL) AS null_count, count(*) AS total_rows FROM delivery_orders
UNION ALL
SELECT 'status' AS column_name, count(*) FILTER (WHERE status IS NULL) AS null_count, count(*) AS total_rows FROM delivery_orders
UNION ALL
SELECT 'cancel_reason' AS column_name, count(*) FILTER (WHERE cancel_reason IS NULL) AS null_count, count(*) AS total_rows FROM delivery_orders
UNION ALL
SELECT 'total_amount' AS column_name, count(*) FILTER (WHERE total_amount IS NULL) AS null_count, count(*) AS total_rows FROM delivery_orders
UNION ALL
SELECT 'delivery_fee' AS column_name, count(*) FILTER (WHERE delivery_fee IS NULL) AS null_count, count(*) AS total_rows FROM delivery_orders
UNION ALL
SELECT 'promo_discount' AS column_name, count(*) FILTER (WHERE promo_discount IS NULL) AS null_count, count(*) AS total_rows FROM delivery_orders
UNION ALL
SELECT 'updated_ts' AS column_name, count(*) FILTER (WHERE updated_ts IS NULL) AS null_count, count(*) AS total_rows FROM delivery_orders
