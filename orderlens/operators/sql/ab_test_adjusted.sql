WITH current_orders AS (
  SELECT * FROM delivery_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_ts DESC,
    user_id DESC NULLS LAST, restaurant_id DESC NULLS LAST, created_ts DESC NULLS LAST, assigned_ts DESC NULLS LAST, picked_up_ts DESC NULLS LAST, delivered_ts DESC NULLS LAST, canceled_ts DESC NULLS LAST, status DESC NULLS LAST, cancel_reason DESC NULLS LAST, total_amount DESC NULLS LAST, delivery_fee DESC NULLS LAST, promo_discount DESC NULLS LAST) = 1),
members AS (
  SELECT user_id, min(ab_group) AS arm, min(assigned_ts) AS entered FROM ab_assignments GROUP BY user_id
  HAVING count(*) = count(*) FILTER (ab_group = 'A') OR count(*) = count(*) FILTER (ab_group = 'B')),
facts AS (
  SELECT m.user_id, m.arm, o.created_ts >= m.entered AS after, o.order_id, o.status = 'delivered' AS delivered,
    coalesce(o.total_amount + o.delivery_fee - o.promo_discount, 0)::DOUBLE AS gmv
  FROM members AS m LEFT JOIN current_orders AS o USING (user_id)),
points AS (
  SELECT 'orders' AS metric, arm, user_id, count(order_id) FILTER (NOT after)::DOUBLE AS x, count(order_id) FILTER (after)::DOUBLE AS y
  FROM facts GROUP BY ALL
  UNION ALL
  SELECT 'delivered_orders', arm, user_id, count(*) FILTER (delivered AND NOT after), count(*) FILTER (delivered AND after)
  FROM facts GROUP BY ALL
  UNION ALL
  SELECT 'gmv', arm, user_id, coalesce(sum(gmv) FILTER (order_id IS NOT NULL AND NOT after), 0), coalesce(sum(gmv) FILTER (order_id IS NOT NULL AND after), 0)
  FROM facts GROUP BY ALL),
off AS (SELECT *, x - avg(x) OVER w AS dx, y - avg(y) OVER w AS dy FROM points WINDOW w AS (PARTITION BY metric, arm)),
slopes AS (SELECT metric, CASE WHEN sum(dx * dx) = 0 THEN 0 ELSE sum(dx * dy) / sum(dx * dx) END AS slope FROM off GROUP BY metric),
arms AS (
  SELECT metric, arm, count(*) AS n, avg(y) AS y, var_samp(y) / count(*) AS v,
    avg(y - slope * x) AS ay, var_samp(y - slope * x) / count(*) AS av
  FROM points JOIN slopes USING (metric) GROUP BY metric, arm)
SELECT a.metric, a.n AS users_a, b.n AS users_b, b.y - a.y AS diff, sqrt(a.v + b.v) AS std_error,
  b.ay - a.ay AS adjusted_diff, sqrt(a.av + b.av) AS adjusted_std_error,
  b.ay - a.ay - 1.96 * sqrt(a.av + b.av) AS ci_low, b.ay - a.ay + 1.96 * sqrt(a.av + b.av) AS ci_high
FROM arms AS a JOIN arms AS b USING (metric) WHERE a.arm = 'A' AND b.arm = 'B'
