SELECT value, n FROM (
    SELECT car_model AS value, count(*) AS n,
           row_number() OVER (ORDER BY count(*) DESC, car_model NULLS FIRST) AS rk
    FROM listings_staging GROUP BY car_model
) AS r
WHERE rk = 1 AND (value IS NULL OR value NOT IN ('HILUX '))
