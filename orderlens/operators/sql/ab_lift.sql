-- Everything is a whole number until its one rounding: counts, and mean minutes in hundredths.
WITH counted AS (
  SELECT count_if(ab_group = 'A') AS n_a, count_if(ab_group = 'B') AS n_b,
    count_if(ab_group = 'A' AND status = 'delivered') AS done_a, count_if(ab_group = 'B' AND status = 'delivered') AS done_b,
    count_if(ab_group = 'A' AND status = 'canceled') AS lost_a, count_if(ab_group = 'B' AND status = 'canceled') AS lost_b,
    round(avg(round(date_diff('microsecond', created_ts, delivered_ts) / 600000)) FILTER (ab_group = 'A' AND status = 'delivered')) AS time_a,
    round(avg(round(date_diff('microsecond', created_ts, delivered_ts) / 600000)) FILTER (ab_group = 'B' AND status = 'delivered')) AS time_b
  FROM delivery_orders JOIN ab_assignments USING (user_id))
SELECT round(10000 * done_a / n_a) / 10000 AS delivered_rate,
  round(1000 * (done_b * n_a - done_a * n_b) / (n_a * n_b)) / 1000 AS diff_abs_delivered,
  round(100000 * (done_b * n_a - done_a * n_b) / nullif(done_a * n_b, 0)) / 1000 AS diff_pct_delivered,
  round(10000 * lost_a / n_a) / 10000 AS cancel_rate,
  round(1000 * (lost_b * n_a - lost_a * n_b) / (n_a * n_b)) / 1000 AS diff_abs_cancel,
  round(100000 * (lost_b * n_a - lost_a * n_b) / nullif(lost_a * n_b, 0)) / 1000 AS diff_pct_cancel,
  time_a / 100 AS avg_delivery_minutes,
  round(10 * (time_b - time_a)) / 1000 AS diff_abs_delivery_minutes,
  round(100000 * (time_b - time_a) / nullif(time_a, 0)) / 1000 AS diff_pct_delivery_minutes
FROM counted WHERE n_a > 0 AND n_b > 0
