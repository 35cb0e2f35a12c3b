SELECT car_key, location_key, price, odometer,
       CAST(coalesce(price, 0) - coalesce(avg_price_state, 0) AS DOUBLE) AS gap_to_state,
       CASE WHEN odometer = 0 THEN NULL ELSE price / odometer END AS price_per_km,
       CAST(CASE WHEN price < 0 THEN 0 WHEN price >= 200000 THEN 21 ELSE floor(price / 10000) + 1 END AS BIGINT) AS price_bucket,
       CASE WHEN price > 0 THEN ln(price) END AS log_price
FROM listings_obt
