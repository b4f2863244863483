SELECT user_id, count(DISTINCT ab_group) AS arms FROM ab_assignments
WHERE ab_group IS NOT NULL GROUP BY user_id HAVING count(DISTINCT ab_group) >= 2
