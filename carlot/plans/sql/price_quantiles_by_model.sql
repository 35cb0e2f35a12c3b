SELECT year, car_model, count(*) AS n, quantile_cont(price, 0.25) AS p25,
       quantile_cont(price, 0.5) AS p50, quantile_cont(price, 0.75) AS p75
FROM listings_obt GROUP BY year, car_model
