SELECT user_id, count(*) AS occurrences FROM ab_assignments WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) > 1
