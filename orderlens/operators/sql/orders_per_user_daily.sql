WITH g AS (SELECT CAST(created_ts AS DATE) AS date, count(*) AS n, count(DISTINCT user_id) AS u FROM delivery_orders GROUP BY 1)
SELECT date, (CASE WHEN CAST(u AS HUGEINT) = 0 THEN NULL ELSE sign(CAST(n AS HUGEINT)) * sign(CAST(u AS HUGEINT)) * ((2 * abs(CAST(n AS HUGEINT)) * 1000 + abs(CAST(u AS HUGEINT))) // (2 * abs(CAST(u AS HUGEINT)))) END)::DOUBLE / 1000 AS day_order_per_user FROM g
