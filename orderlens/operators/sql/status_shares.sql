WITH c AS (SELECT status, count(*) AS n FROM delivery_orders GROUP BY status),
t AS (SELECT sum(n) AS total FROM c)
SELECT c.status, (CASE WHEN CAST(t.total AS HUGEINT) = 0 THEN NULL ELSE sign(CAST(100 * c.n AS HUGEINT)) * sign(CAST(t.total AS HUGEINT)) * ((2 * abs(CAST(100 * c.n AS HUGEINT)) * 100 + abs(CAST(t.total AS HUGEINT))) // (2 * abs(CAST(t.total AS HUGEINT)))) END)::DOUBLE / 100 AS status_ratio FROM c, t
