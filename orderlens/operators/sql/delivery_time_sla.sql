WITH t AS (SELECT (CASE WHEN date_diff('microsecond', created_ts, delivered_ts) < 0 THEN -((-date_diff('microsecond', created_ts, delivered_ts) + 300000) // 600000) ELSE (date_diff('microsecond', created_ts, delivered_ts) + 300000) // 600000 END) AS h FROM delivery_orders WHERE delivered_ts IS NOT NULL),
a AS (SELECT count(*) AS n, count(*) FILTER (WHERE h < 4500) AS fast, sum(h) AS s, quantile_cont(CAST(h AS DOUBLE), 0.5) AS med FROM t)
SELECT (CASE WHEN CAST(n AS HUGEINT) = 0 THEN NULL ELSE sign(CAST(fast AS HUGEINT)) * sign(CAST(n AS HUGEINT)) * ((2 * abs(CAST(fast AS HUGEINT)) * 100 + abs(CAST(n AS HUGEINT))) // (2 * abs(CAST(n AS HUGEINT)))) END)::DOUBLE / 100 AS share_orders_less_45_minutes, (CASE WHEN CAST(100 * n AS HUGEINT) = 0 THEN NULL ELSE sign(CAST(s AS HUGEINT)) * sign(CAST(100 * n AS HUGEINT)) * ((2 * abs(CAST(s AS HUGEINT)) * 100 + abs(CAST(100 * n AS HUGEINT))) // (2 * abs(CAST(100 * n AS HUGEINT)))) END)::DOUBLE / 100 AS avg_delivery_time, med / 100 AS median_delivery_time FROM a
