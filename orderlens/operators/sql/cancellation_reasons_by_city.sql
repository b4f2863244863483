WITH c AS (
  SELECT r.city, o.cancel_reason, count(*) AS n FROM delivery_orders AS o JOIN restaurants AS r ON o.restaurant_id = r.restaurant_id
  WHERE o.status = 'canceled' GROUP BY r.city, o.cancel_reason),
t AS (SELECT city, sum(n) AS total FROM c GROUP BY city)
SELECT c.city, c.cancel_reason, c.n AS canceled_orders, (CASE WHEN CAST(t.total AS HUGEINT) = 0 THEN NULL ELSE sign(CAST(c.n AS HUGEINT)) * sign(CAST(t.total AS HUGEINT)) * ((2 * abs(CAST(c.n AS HUGEINT)) * 1000 + abs(CAST(t.total AS HUGEINT))) // (2 * abs(CAST(t.total AS HUGEINT)))) END)::DOUBLE / 1000 AS reason_share
FROM c JOIN t ON c.city IS NOT DISTINCT FROM t.city
