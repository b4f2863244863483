WITH t AS (
  SELECT isodow(created_ts) AS weekday, hour(created_ts) AS hour, delivered_ts, (CASE WHEN date_diff('microsecond', created_ts, delivered_ts) < 0 THEN -((-date_diff('microsecond', created_ts, delivered_ts) + 300000) // 600000) ELSE (date_diff('microsecond', created_ts, delivered_ts) + 300000) // 600000 END) AS h
  FROM delivery_orders WHERE created_ts IS NOT NULL),
a AS (SELECT weekday, hour, count(*) AS orders, count(delivered_ts) AS delivered_orders, sum(h) AS s FROM t GROUP BY weekday, hour)
SELECT weekday, hour, orders, delivered_orders, (CASE WHEN CAST(100 * delivered_orders AS HUGEINT) = 0 THEN NULL ELSE sign(CAST(s AS HUGEINT)) * sign(CAST(100 * delivered_orders AS HUGEINT)) * ((2 * abs(CAST(s AS HUGEINT)) * 100 + abs(CAST(100 * delivered_orders AS HUGEINT))) // (2 * abs(CAST(100 * delivered_orders AS HUGEINT)))) END)::DOUBLE / 100 AS avg_delivery_minutes FROM a
