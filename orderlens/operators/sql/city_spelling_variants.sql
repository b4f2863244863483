WITH v AS (
  SELECT city, lower(trim(nfc_normalize(city))) AS normal_city, count(*) AS restaurant_rows
  FROM restaurants WHERE city IS NOT NULL GROUP BY city),
s AS (SELECT normal_city FROM v GROUP BY normal_city HAVING count(*) > 1)
SELECT v.city, v.normal_city, v.restaurant_rows FROM v JOIN s ON v.normal_city = s.normal_city
