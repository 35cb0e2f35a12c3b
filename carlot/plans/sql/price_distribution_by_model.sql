SELECT car_model, min(price) AS min_price, avg(price) AS mean_price,
       quantile_cont(price, 0.5) AS median_price, max(price) AS max_price
FROM listings_obt GROUP BY car_model
