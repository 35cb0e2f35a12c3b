SELECT location_key, suburb, state, mi * 1.60934 AS distance_km, mi AS distance_mi
FROM (
    SELECT location_key, suburb, state,
           2 * 3961 * asin(sqrt(pow(sin((radians(geolocation.latitude) - radians(-25.0)) / 2), 2)
               + cos(radians(-25.0)) * cos(radians(geolocation.latitude))
               * pow(sin((radians(geolocation.longitude) - radians(134.0)) / 2), 2))) AS mi
    FROM location_dim
) AS d
