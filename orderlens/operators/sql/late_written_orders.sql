WITH t AS (
  SELECT CAST(coalesce(delivered_ts, canceled_ts) AS DATE) AS date, date_diff('microsecond', coalesce(delivered_ts, canceled_ts), updated_ts) AS us, (CASE WHEN date_diff('microsecond', coalesce(delivered_ts, canceled_ts), updated_ts) < 0 THEN -((-date_diff('microsecond', coalesce(delivered_ts, canceled_ts), updated_ts) + 300000) // 600000) ELSE (date_diff('microsecond', coalesce(delivered_ts, canceled_ts), updated_ts) + 300000) // 600000 END) AS h
  FROM delivery_orders WHERE coalesce(delivered_ts, canceled_ts) IS NOT NULL AND updated_ts IS NOT NULL),
a AS (SELECT date, count(*) AS ended_rows, count(*) FILTER (WHERE us > CAST(1440 AS BIGINT) * 60000000) AS late_rows, max(h) AS mx FROM t GROUP BY date)
SELECT date, ended_rows, late_rows, (CASE WHEN CAST(ended_rows AS HUGEINT) = 0 THEN NULL ELSE sign(CAST(late_rows AS HUGEINT)) * sign(CAST(ended_rows AS HUGEINT)) * ((2 * abs(CAST(late_rows AS HUGEINT)) * 1000 + abs(CAST(ended_rows AS HUGEINT))) // (2 * abs(CAST(ended_rows AS HUGEINT)))) END)::DOUBLE / 1000 AS late_share, CAST(mx AS DOUBLE) / 100 AS max_lag_minutes FROM a
