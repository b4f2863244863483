WITH g AS (SELECT strftime(created_ts, '%m') AS month, strftime(created_ts, '%Y') AS year, count(DISTINCT user_id) AS u, sum(total_amount) - coalesce(sum(promo_discount), 0) AS net
  FROM delivery_orders WHERE delivered_ts IS NOT NULL GROUP BY 1, 2)
SELECT (CASE WHEN CAST(100 * u AS HUGEINT) = 0 THEN NULL ELSE sign(CAST(CAST((net) * 100 AS HUGEINT) AS HUGEINT)) * sign(CAST(100 * u AS HUGEINT)) * ((2 * abs(CAST(CAST((net) * 100 AS HUGEINT) AS HUGEINT)) * 1000 + abs(CAST(100 * u AS HUGEINT))) // (2 * abs(CAST(100 * u AS HUGEINT)))) END)::DOUBLE / 1000 AS month_arpu, month, year FROM g
