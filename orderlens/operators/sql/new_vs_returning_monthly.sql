WITH f AS (SELECT user_id, min(created_ts) AS first_ts FROM delivery_orders WHERE user_id IS NOT NULL GROUP BY user_id),
a AS (SELECT DISTINCT user_id, strftime(created_ts, '%m') AS month, strftime(created_ts, '%Y') AS year FROM delivery_orders WHERE user_id IS NOT NULL)
SELECT a.month, a.year,
  CASE WHEN a.month = strftime(f.first_ts, '%m') AND a.year = strftime(f.first_ts, '%Y') THEN 'new' ELSE 'returning' END AS user_type,
  count(*) AS users_count
FROM a JOIN f ON a.user_id = f.user_id GROUP BY 1, 2, 3
