WITH rn AS (SELECT DISTINCT restaurant_id, lower(trim(nfc_normalize(city))) AS city FROM restaurants WHERE restaurant_id IS NOT NULL AND city IS NOT NULL),
t AS (SELECT r.city, (CASE WHEN date_diff('microsecond', o.created_ts, o.delivered_ts) < 0 THEN -((-date_diff('microsecond', o.created_ts, o.delivered_ts) + 300000) // 600000) ELSE (date_diff('microsecond', o.created_ts, o.delivered_ts) + 300000) // 600000 END) AS h
  FROM delivery_orders AS o JOIN rn AS r ON o.restaurant_id = r.restaurant_id WHERE o.delivered_ts IS NOT NULL),
a AS (SELECT city, count(*) AS n, count(*) FILTER (WHERE h < 4500) AS fast, sum(h) AS s, quantile_cont(CAST(h AS DOUBLE), 0.5) AS med FROM t GROUP BY city)
SELECT city AS normal_city, n AS delivered_orders, (CASE WHEN CAST(n AS HUGEINT) = 0 THEN NULL ELSE sign(CAST(fast AS HUGEINT)) * sign(CAST(n AS HUGEINT)) * ((2 * abs(CAST(fast AS HUGEINT)) * 100 + abs(CAST(n AS HUGEINT))) // (2 * abs(CAST(n AS HUGEINT)))) END)::DOUBLE / 100 AS share_orders_less_45_minutes, (CASE WHEN CAST(100 * n AS HUGEINT) = 0 THEN NULL ELSE sign(CAST(s AS HUGEINT)) * sign(CAST(100 * n AS HUGEINT)) * ((2 * abs(CAST(s AS HUGEINT)) * 100 + abs(CAST(100 * n AS HUGEINT))) // (2 * abs(CAST(100 * n AS HUGEINT)))) END)::DOUBLE / 100 AS avg_delivery_time,
  med / 100 AS median_delivery_time FROM a
