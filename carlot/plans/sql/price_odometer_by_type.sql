SELECT type, quantile_cont(odometer, 0.5) AS median_odometer, avg(price) AS mean_price
FROM listings_obt GROUP BY type
