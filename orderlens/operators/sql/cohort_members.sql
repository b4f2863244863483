WITH f AS (SELECT user_id, CAST(min(created_ts) AS DATE) AS first_time_order FROM delivery_orders WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT first_time_order, user_id, count(*) OVER (PARTITION BY first_time_order) AS cohort_size FROM f
