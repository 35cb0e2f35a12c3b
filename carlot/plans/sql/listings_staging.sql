-- Distinct cleaned and typed listings: complete cards only, units stripped, text canonicalised.
SELECT DISTINCT date, price, odometer, year, car_model, type, suburb, state
FROM (
    SELECT
        TRY_CAST(TRY_STRPTIME(date, '%Y-%m-%d') AS DATE) AS date,
        TRY_CAST(translate(price, '$,', '') AS BIGINT) AS price,
        TRY_CAST(replace(replace(odometer, 'km', ''), ',', '') AS BIGINT) AS odometer,
        TRY_CAST(year AS BIGINT) AS year,
        CASE WHEN upper(car_model) LIKE '%LAND CRUISER%' THEN 'LANDCRUISER'
             ELSE replace(upper(car_model), upper(type), '') END AS car_model,
        CASE WHEN upper(type) = '' THEN 'NOT SPECIFIED' ELSE translate(upper(type), '()', '') END AS type,
        regexp_replace(translate(upper(suburb), '()', ''), '^[\s\x{0B}\x{85}\p{Z}]+', '') AS suburb,
        state
    FROM listing_cards
    WHERE date IS NOT NULL AND price IS NOT NULL AND odometer IS NOT NULL AND year IS NOT NULL
      AND car_model IS NOT NULL AND type IS NOT NULL AND suburb IS NOT NULL AND state IS NOT NULL
      AND price <> 'For Auction' AND suffix(odometer, 'km')
) AS typed
WHERE date IS NOT NULL AND price IS NOT NULL AND odometer IS NOT NULL AND year IS NOT NULL
