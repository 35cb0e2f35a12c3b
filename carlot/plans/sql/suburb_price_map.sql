SELECT state, suburb, max(geolocation.longitude) AS longitude, max(geolocation.latitude) AS latitude,
       quantile_cont(price, 0.5) AS median_price, avg(price) AS mean_price,
       quantile_cont(odometer, 0.5) AS median_odometer
FROM listings_obt GROUP BY state, suburb
