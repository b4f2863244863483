SELECT count(DISTINCT user_id) AS wau, strftime(created_ts, '%W') AS week, strftime(created_ts, '%Y') AS year FROM delivery_orders GROUP BY 2, 3
