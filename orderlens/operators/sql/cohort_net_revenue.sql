WITH r AS (SELECT user_id, CAST(date_trunc('week', CAST(created_ts AS DATE) - 1) AS DATE) AS p, delivered_ts, total_amount, promo_discount
  FROM delivery_orders WHERE user_id IS NOT NULL AND created_ts IS NOT NULL),
f AS (SELECT user_id, min(p) AS c FROM r GROUP BY user_id),
s AS (SELECT c, count(*) AS cohort_size FROM f GROUP BY c),
m AS (SELECT f.c, (r.p - f.c) // 7 AS k, count(*) AS delivered_orders, coalesce(sum(r.total_amount), 0) - coalesce(sum(r.promo_discount), 0) AS net
  FROM r JOIN f ON r.user_id = f.user_id WHERE r.delivered_ts IS NOT NULL GROUP BY 1, 2),
w AS (SELECT m.*, s.cohort_size, sum(m.net) OVER (PARTITION BY m.c ORDER BY m.k ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum FROM m JOIN s ON m.c = s.c)
SELECT c AS first_week_order, CAST(k AS BIGINT) AS week_number, cohort_size, delivered_orders, CAST(net AS DOUBLE) AS net_gmv, CAST(cum AS DOUBLE) AS cumulative_net_gmv,
  (CASE WHEN CAST(100 * cohort_size AS HUGEINT) = 0 THEN NULL ELSE sign(CAST(CAST(cum * 100 AS HUGEINT) AS HUGEINT)) * sign(CAST(100 * cohort_size AS HUGEINT)) * ((2 * abs(CAST(CAST(cum * 100 AS HUGEINT) AS HUGEINT)) * 100 + abs(CAST(100 * cohort_size AS HUGEINT))) // (2 * abs(CAST(100 * cohort_size AS HUGEINT)))) END)::DOUBLE / 100 AS cumulative_net_gmv_per_user FROM w
