SELECT count(DISTINCT user_id) AS mau, strftime(created_ts, '%m') AS month, strftime(created_ts, '%Y') AS year FROM delivery_orders GROUP BY 2, 3
