WITH nu AS (SELECT DISTINCT user_id, lower(trim(nfc_normalize(city))) AS user_city FROM app_users WHERE user_id IS NOT NULL AND city IS NOT NULL),
nr AS (SELECT DISTINCT restaurant_id, lower(trim(nfc_normalize(city))) AS restaurant_city FROM restaurants WHERE restaurant_id IS NOT NULL AND city IS NOT NULL),
p AS (SELECT DISTINCT o.order_id, nu.user_city, nr.restaurant_city FROM delivery_orders o JOIN nu ON o.user_id = nu.user_id JOIN nr ON o.restaurant_id = nr.restaurant_id WHERE o.order_id IS NOT NULL),
t AS (SELECT user_city, count(DISTINCT order_id) AS user_city_orders FROM p GROUP BY user_city),
m AS (SELECT user_city, restaurant_city, count(*) AS orders FROM p WHERE user_city <> restaurant_city GROUP BY user_city, restaurant_city)
SELECT m.user_city, m.restaurant_city, m.orders, t.user_city_orders, (CASE WHEN CAST(t.user_city_orders AS HUGEINT) = 0 THEN NULL ELSE sign(CAST(m.orders AS HUGEINT)) * sign(CAST(t.user_city_orders AS HUGEINT)) * ((2 * abs(CAST(m.orders AS HUGEINT)) * 1000 + abs(CAST(t.user_city_orders AS HUGEINT))) // (2 * abs(CAST(t.user_city_orders AS HUGEINT)))) END)::DOUBLE / 1000 AS mismatch_share FROM m JOIN t ON m.user_city = t.user_city
