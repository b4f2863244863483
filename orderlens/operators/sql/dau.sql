SELECT CAST(created_ts AS DATE) AS date, count(DISTINCT user_id) AS dau FROM delivery_orders GROUP BY 1
