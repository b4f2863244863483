WITH a AS (SELECT DISTINCT user_id, CAST(date_trunc('month', CAST(created_ts AS DATE)) AS DATE) AS p FROM delivery_orders WHERE user_id IS NOT NULL),
f AS (SELECT user_id, min(p) AS c FROM a GROUP BY user_id),
s AS (SELECT c, count(*) AS size FROM f GROUP BY c),
m AS (SELECT f.c, (year(a.p) * 12 + month(a.p)) - (year(f.c) * 12 + month(f.c)) AS k, count(*) AS active_users FROM a JOIN f ON a.user_id = f.user_id GROUP BY 1, 2)
SELECT m.c AS first_month_order, CAST(m.k AS BIGINT) AS month_number, m.active_users, (CASE WHEN CAST(s.size AS HUGEINT) = 0 THEN NULL ELSE sign(CAST(m.active_users AS HUGEINT)) * sign(CAST(s.size AS HUGEINT)) * ((2 * abs(CAST(m.active_users AS HUGEINT)) * 1000 + abs(CAST(s.size AS HUGEINT))) // (2 * abs(CAST(s.size AS HUGEINT)))) END)::DOUBLE / 1000 AS retention_by_months
FROM m JOIN s ON m.c = s.c
