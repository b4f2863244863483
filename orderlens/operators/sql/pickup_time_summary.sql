WITH t AS (SELECT (CASE WHEN date_diff('microsecond', assigned_ts, picked_up_ts) < 0 THEN -((-date_diff('microsecond', assigned_ts, picked_up_ts) + 300000) // 600000) ELSE (date_diff('microsecond', assigned_ts, picked_up_ts) + 300000) // 600000 END) AS h FROM delivery_orders WHERE assigned_ts IS NOT NULL AND picked_up_ts IS NOT NULL),
a AS (SELECT count(*) AS n, sum(h) AS s, quantile_cont(CAST(h AS DOUBLE), 0.5) AS med, max(h) AS mx FROM t)
SELECT n AS orders, (CASE WHEN CAST(100 * n AS HUGEINT) = 0 THEN NULL ELSE sign(CAST(s AS HUGEINT)) * sign(CAST(100 * n AS HUGEINT)) * ((2 * abs(CAST(s AS HUGEINT)) * 100 + abs(CAST(100 * n AS HUGEINT))) // (2 * abs(CAST(100 * n AS HUGEINT)))) END)::DOUBLE / 100 AS avg_pickup_minutes, med / 100 AS median_pickup_minutes, CAST(mx AS DOUBLE) / 100 AS max_pickup_minutes FROM a
