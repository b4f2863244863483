WITH b AS (SELECT CASE WHEN promo_discount > 0 THEN 'promo' ELSE 'regular' END AS promo_orders,
    total_amount - promo_discount AS net, promo_discount FROM delivery_orders WHERE delivered_ts IS NOT NULL),
g AS (SELECT promo_orders, sum(net) AS revenue, count(*) AS total_orders, sum(promo_discount) AS disc, count(promo_discount) AS nd FROM b GROUP BY 1),
t AS (SELECT sum(total_orders) AS all_rows FROM g)
SELECT promo_orders, CAST(revenue AS DOUBLE) AS revenue, total_orders, (CASE WHEN CAST(all_rows AS HUGEINT) = 0 THEN NULL ELSE sign(CAST(total_orders AS HUGEINT)) * sign(CAST(all_rows AS HUGEINT)) * ((2 * abs(CAST(total_orders AS HUGEINT)) * 1000 + abs(CAST(all_rows AS HUGEINT))) // (2 * abs(CAST(all_rows AS HUGEINT)))) END)::DOUBLE / 1000 AS orders_share,
  CASE WHEN promo_orders = 'promo' THEN (CASE WHEN CAST(100 * nd AS HUGEINT) = 0 THEN NULL ELSE sign(CAST(CAST((disc) * 100 AS HUGEINT) AS HUGEINT)) * sign(CAST(100 * nd AS HUGEINT)) * ((2 * abs(CAST(CAST((disc) * 100 AS HUGEINT) AS HUGEINT)) * 100 + abs(CAST(100 * nd AS HUGEINT))) // (2 * abs(CAST(100 * nd AS HUGEINT)))) END)::DOUBLE / 100 ELSE 0.0 END AS avg_promo_discount,
  (CASE WHEN CAST(100 * total_orders AS HUGEINT) = 0 THEN NULL ELSE sign(CAST(CAST((revenue) * 100 AS HUGEINT) AS HUGEINT)) * sign(CAST(100 * total_orders AS HUGEINT)) * ((2 * abs(CAST(CAST((revenue) * 100 AS HUGEINT) AS HUGEINT)) * 100 + abs(CAST(100 * total_orders AS HUGEINT))) // (2 * abs(CAST(100 * total_orders AS HUGEINT)))) END)::DOUBLE / 100 AS aov
FROM g, t
