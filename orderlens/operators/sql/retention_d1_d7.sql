WITH f AS (SELECT user_id, CAST(min(created_ts) AS DATE) AS first_time_order FROM delivery_orders WHERE user_id IS NOT NULL GROUP BY user_id),
a AS (SELECT DISTINCT user_id, CAST(created_ts AS DATE) AS d FROM delivery_orders WHERE user_id IS NOT NULL),
c AS (SELECT f.first_time_order, count(DISTINCT f.user_id) AS cohort_size,
  count(DISTINCT a.user_id) FILTER (WHERE a.d - f.first_time_order = 1) AS d1,
  count(DISTINCT a.user_id) FILTER (WHERE a.d - f.first_time_order = 7) AS d7
  FROM f LEFT JOIN a ON a.user_id = f.user_id GROUP BY f.first_time_order)
SELECT first_time_order, cohort_size, (CASE WHEN CAST(cohort_size AS HUGEINT) = 0 THEN NULL ELSE sign(CAST(d1 AS HUGEINT)) * sign(CAST(cohort_size AS HUGEINT)) * ((2 * abs(CAST(d1 AS HUGEINT)) * 1000 + abs(CAST(cohort_size AS HUGEINT))) // (2 * abs(CAST(cohort_size AS HUGEINT)))) END)::DOUBLE / 1000 AS d1_retention, (CASE WHEN CAST(cohort_size AS HUGEINT) = 0 THEN NULL ELSE sign(CAST(d7 AS HUGEINT)) * sign(CAST(cohort_size AS HUGEINT)) * ((2 * abs(CAST(d7 AS HUGEINT)) * 1000 + abs(CAST(cohort_size AS HUGEINT))) // (2 * abs(CAST(cohort_size AS HUGEINT)))) END)::DOUBLE / 1000 AS d7_retention FROM c
