WITH c AS (SELECT count(*) AS n,
  count(*) FILTER (WHERE canceled_ts IS NOT NULL) AS c_all,
  count(*) FILTER (WHERE canceled_ts IS NOT NULL AND assigned_ts IS NULL) AS c_before,
  count(*) FILTER (WHERE canceled_ts IS NOT NULL AND assigned_ts IS NOT NULL) AS c_after FROM delivery_orders)
SELECT (CASE WHEN CAST(n AS HUGEINT) = 0 THEN NULL ELSE sign(CAST(c_all AS HUGEINT)) * sign(CAST(n AS HUGEINT)) * ((2 * abs(CAST(c_all AS HUGEINT)) * 1000 + abs(CAST(n AS HUGEINT))) // (2 * abs(CAST(n AS HUGEINT)))) END)::DOUBLE / 1000 AS total_canceled_ratio, (CASE WHEN CAST(n AS HUGEINT) = 0 THEN NULL ELSE sign(CAST(c_before AS HUGEINT)) * sign(CAST(n AS HUGEINT)) * ((2 * abs(CAST(c_before AS HUGEINT)) * 1000 + abs(CAST(n AS HUGEINT))) // (2 * abs(CAST(n AS HUGEINT)))) END)::DOUBLE / 1000 AS canceled_before_assigned_ratio,
  (CASE WHEN CAST(n AS HUGEINT) = 0 THEN NULL ELSE sign(CAST(c_after AS HUGEINT)) * sign(CAST(n AS HUGEINT)) * ((2 * abs(CAST(c_after AS HUGEINT)) * 1000 + abs(CAST(n AS HUGEINT))) // (2 * abs(CAST(n AS HUGEINT)))) END)::DOUBLE / 1000 AS canceled_after_assigned_ratio FROM c
