SELECT restaurant_id, count(*) AS occurrences FROM restaurants WHERE restaurant_id IS NOT NULL GROUP BY restaurant_id HAVING count(*) > 1
