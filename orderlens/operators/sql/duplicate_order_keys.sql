SELECT order_id, count(*) AS occurrences FROM delivery_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
