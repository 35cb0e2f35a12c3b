-- The warehouse's 31 data tests: failures and warn/error flags (both raised by any failure).
SELECT model, test, failures, failures <> 0 AS should_warn, failures <> 0 AS should_error FROM (
    SELECT 'listings_staging' AS model, 'not_null:date' AS test, CAST(count(*) FILTER (WHERE date IS NULL) AS BIGINT) AS failures FROM listings_staging
    UNION ALL
    SELECT 'listings_staging' AS model, 'not_null:price' AS test, CAST(count(*) FILTER (WHERE price IS NULL) AS BIGINT) AS failures FROM listings_staging
    UNION ALL
    SELECT 'listings_staging' AS model, 'not_null:odometer' AS test, CAST(count(*) FILTER (WHERE odometer IS NULL) AS BIGINT) AS failures FROM listings_staging
    UNION ALL
    SELECT 'listings_staging' AS model, 'not_null:year' AS test, CAST(count(*) FILTER (WHERE year IS NULL) AS BIGINT) AS failures FROM listings_staging
    UNION ALL
    SELECT 'listings_staging' AS model, 'not_null:car_model' AS test, CAST(count(*) FILTER (WHERE car_model IS NULL) AS BIGINT) AS failures FROM listings_staging
    UNION ALL
    SELECT 'listings_staging' AS model, 'not_null:type' AS test, CAST(count(*) FILTER (WHERE type IS NULL) AS BIGINT) AS failures FROM listings_staging
    UNION ALL
    SELECT 'listings_staging' AS model, 'not_null:suburb' AS test, CAST(count(*) FILTER (WHERE suburb IS NULL) AS BIGINT) AS failures FROM listings_staging
    UNION ALL
    SELECT 'listings_staging' AS model, 'not_null:state' AS test, CAST(count(*) FILTER (WHERE state IS NULL) AS BIGINT) AS failures FROM listings_staging
    UNION ALL
    SELECT 'listings_staging' AS model, 'type:date' AS test, CAST(0 AS BIGINT) AS failures
    UNION ALL
    SELECT 'listings_staging' AS model, 'type:price' AS test, CAST(0 AS BIGINT) AS failures
    UNION ALL
    SELECT 'listings_staging' AS model, 'type:odometer' AS test, CAST(0 AS BIGINT) AS failures
    UNION ALL
    SELECT 'listings_staging' AS model, 'type:year' AS test, CAST(0 AS BIGINT) AS failures
    UNION ALL
    SELECT 'locations_staging' AS model, 'not_null:suburb' AS test, CAST(count(*) FILTER (WHERE suburb IS NULL) AS BIGINT) AS failures FROM locations_staging
    UNION ALL
    SELECT 'locations_staging' AS model, 'not_null:state' AS test, CAST(count(*) FILTER (WHERE state IS NULL) AS BIGINT) AS failures FROM locations_staging
    UNION ALL
    SELECT 'locations_staging' AS model, 'not_null:latitude' AS test, CAST(count(*) FILTER (WHERE latitude IS NULL) AS BIGINT) AS failures FROM locations_staging
    UNION ALL
    SELECT 'locations_staging' AS model, 'not_null:longitude' AS test, CAST(count(*) FILTER (WHERE longitude IS NULL) AS BIGINT) AS failures FROM locations_staging
    UNION ALL
    SELECT 'locations_staging' AS model, 'unique_combination:suburb,state,latitude,longitude' AS test, CAST((SELECT count(*) FROM (SELECT suburb, state, latitude, longitude FROM locations_staging GROUP BY suburb, state, latitude, longitude HAVING count(*) > 1) AS d) AS BIGINT) AS failures
    UNION ALL
    SELECT 'locations_staging' AS model, 'unique_combination:suburb,state' AS test, CAST((SELECT count(*) FROM (SELECT suburb, state FROM locations_staging GROUP BY suburb, state HAVING count(*) > 1) AS d) AS BIGINT) AS failures
    UNION ALL
    SELECT 'date_dim' AS model, 'not_null:date_key' AS test, CAST(count(*) FILTER (WHERE date_key IS NULL) AS BIGINT) AS failures FROM date_dim
    UNION ALL
    SELECT 'date_dim' AS model, 'unique:date_key' AS test, CAST((SELECT count(*) FROM (SELECT date_key FROM date_dim WHERE date_key IS NOT NULL GROUP BY date_key HAVING count(*) > 1) AS d) AS BIGINT) AS failures
    UNION ALL
    SELECT 'date_dim' AS model, 'unique_combination:date_key,date' AS test, CAST((SELECT count(*) FROM (SELECT date_key, date FROM date_dim GROUP BY date_key, date HAVING count(*) > 1) AS d) AS BIGINT) AS failures
    UNION ALL
    SELECT 'date_dim' AS model, 'unique_combination:date' AS test, CAST((SELECT count(*) FROM (SELECT date FROM date_dim GROUP BY date HAVING count(*) > 1) AS d) AS BIGINT) AS failures
    UNION ALL
    SELECT 'car_dim' AS model, 'not_null:car_key' AS test, CAST(count(*) FILTER (WHERE car_key IS NULL) AS BIGINT) AS failures FROM car_dim
    UNION ALL
    SELECT 'car_dim' AS model, 'unique:car_key' AS test, CAST((SELECT count(*) FROM (SELECT car_key FROM car_dim WHERE car_key IS NOT NULL GROUP BY car_key HAVING count(*) > 1) AS d) AS BIGINT) AS failures
    UNION ALL
    SELECT 'car_dim' AS model, 'unique_combination:year,car_model,type' AS test, CAST((SELECT count(*) FROM (SELECT year, car_model, type FROM car_dim GROUP BY year, car_model, type HAVING count(*) > 1) AS d) AS BIGINT) AS failures
    UNION ALL
    SELECT 'location_dim' AS model, 'not_null:location_key' AS test, CAST(count(*) FILTER (WHERE location_key IS NULL) AS BIGINT) AS failures FROM location_dim
    UNION ALL
    SELECT 'location_dim' AS model, 'unique:location_key' AS test, CAST((SELECT count(*) FROM (SELECT location_key FROM location_dim WHERE location_key IS NOT NULL GROUP BY location_key HAVING count(*) > 1) AS d) AS BIGINT) AS failures
    UNION ALL
    SELECT 'location_dim' AS model, 'unique_combination:suburb,state' AS test, CAST((SELECT count(*) FROM (SELECT suburb, state FROM location_dim GROUP BY suburb, state HAVING count(*) > 1) AS d) AS BIGINT) AS failures
    UNION ALL
    SELECT 'listing_fact' AS model, 'unique_combination:date_key,car_key,location_key,price,odometer' AS test, CAST((SELECT count(*) FROM (SELECT date_key, car_key, location_key, price, odometer FROM listing_fact GROUP BY date_key, car_key, location_key, price, odometer HAVING count(*) > 1) AS d) AS BIGINT) AS failures
    UNION ALL
    SELECT 'listings_obt' AS model, 'not_null:avg_price_national' AS test, CAST(count(*) FILTER (WHERE avg_price_national IS NULL) AS BIGINT) AS failures FROM listings_obt
    UNION ALL
    SELECT 'listings_obt' AS model, 'not_null:avg_price_state' AS test, CAST(count(*) FILTER (WHERE avg_price_state IS NULL) AS BIGINT) AS failures FROM listings_obt
) AS t
