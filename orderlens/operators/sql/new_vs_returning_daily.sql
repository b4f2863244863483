WITH f AS (SELECT user_id, CAST(min(created_ts) AS DATE) AS first_day FROM delivery_orders WHERE user_id IS NOT NULL GROUP BY user_id),
a AS (SELECT DISTINCT user_id, CAST(created_ts AS DATE) AS d FROM delivery_orders WHERE user_id IS NOT NULL)
SELECT a.d AS date, CASE WHEN a.d = f.first_day THEN 'new' ELSE 'returning' END AS user_type, count(*) AS users_count
FROM a JOIN f ON a.user_id = f.user_id GROUP BY 1, 2
