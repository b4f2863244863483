SELECT user_id, count(*) AS occurrences FROM app_users WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) > 1
