SELECT 'date_key' AS relation, date_key AS key FROM (SELECT DISTINCT date_key FROM listing_fact WHERE date_key IS NOT NULL) AS f
WHERE date_key NOT IN (SELECT date_key FROM date_dim WHERE date_key IS NOT NULL)
UNION ALL
SELECT 'car_key', car_key FROM (SELECT DISTINCT car_key FROM listing_fact WHERE car_key IS NOT NULL) AS f
WHERE car_key NOT IN (SELECT car_key FROM car_dim WHERE car_key IS NOT NULL)
UNION ALL
SELECT 'location_key', location_key FROM (SELECT DISTINCT location_key FROM listing_fact WHERE location_key IS NOT NULL) AS f
WHERE location_key NOT IN (
    SELECT location_key FROM location_dim
    WHERE location_key IS NOT NULL AND geolocation.latitude IS NOT NULL AND geolocation.longitude IS NOT NULL)
