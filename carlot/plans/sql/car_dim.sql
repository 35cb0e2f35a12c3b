-- (year, model, variant) keyed by first staged date, then the triple.
SELECT CAST(row_number() OVER (ORDER BY first_date, year, car_model, type) AS BIGINT) AS car_key,
       year, car_model, type
FROM (SELECT year, car_model, type, min(date) AS first_date FROM listings_staging GROUP BY year, car_model, type) AS c
