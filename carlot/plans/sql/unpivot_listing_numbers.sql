SELECT date, car_model, type, suburb, state, 'price' AS field_name, CAST(price AS VARCHAR) AS value FROM listings_staging
UNION ALL
SELECT date, car_model, type, suburb, state, 'odometer', CAST(odometer AS VARCHAR) FROM listings_staging
UNION ALL
SELECT date, car_model, type, suburb, state, 'year', CAST(year AS VARCHAR) FROM listings_staging
