SELECT 'a_only' AS side, car_key, n FROM (
    SELECT car_key, count(*) AS n FROM listing_fact GROUP BY car_key
    EXCEPT SELECT car_key, count(*) FROM listings_obt GROUP BY car_key) AS a
UNION ALL
SELECT 'b_only', car_key, n FROM (
    SELECT car_key, count(*) AS n FROM listings_obt GROUP BY car_key
    EXCEPT SELECT car_key, count(*) FROM listing_fact GROUP BY car_key) AS b
