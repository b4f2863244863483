WITH g AS (SELECT ab_group, count(DISTINCT user_id) AS ab_users FROM ab_assignments GROUP BY ab_group),
t AS (SELECT sum(ab_users) AS total FROM g)
SELECT g.ab_group, g.ab_users, (CASE WHEN CAST(t.total AS HUGEINT) = 0 THEN NULL ELSE sign(CAST(g.ab_users AS HUGEINT)) * sign(CAST(t.total AS HUGEINT)) * ((2 * abs(CAST(g.ab_users AS HUGEINT)) * 100 + abs(CAST(t.total AS HUGEINT))) // (2 * abs(CAST(t.total AS HUGEINT)))) END)::DOUBLE / 100 AS ab_share FROM g, t
