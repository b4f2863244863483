WITH c AS (SELECT cancel_reason, count(*) AS n FROM delivery_orders WHERE status = 'canceled' GROUP BY cancel_reason),
t AS (SELECT sum(n) AS total FROM c)
SELECT c.cancel_reason, c.n AS canceled_orders_by_reason, (CASE WHEN CAST(t.total AS HUGEINT) = 0 THEN NULL ELSE sign(CAST(c.n AS HUGEINT)) * sign(CAST(t.total AS HUGEINT)) * ((2 * abs(CAST(c.n AS HUGEINT)) * 1000 + abs(CAST(t.total AS HUGEINT))) // (2 * abs(CAST(t.total AS HUGEINT)))) END)::DOUBLE / 1000 AS canceled_ratio FROM c, t
