SELECT state, suburb, type, count(*) AS listings, avg(price) AS mean_price,
       quantile_cont(odometer, 0.5) AS median_odometer, avg(price - avg_price_national) AS mean_gap_to_national
FROM listings_obt GROUP BY state, suburb, type
