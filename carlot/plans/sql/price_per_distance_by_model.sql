SELECT car_model, count(*) AS n, quantile_cont(ratio, 0.25) AS p25, quantile_cont(ratio, 0.5) AS p50, quantile_cont(ratio, 0.75) AS p75
FROM (SELECT car_model, CAST(price AS DOUBLE) * 1000 / odometer AS ratio FROM listings_obt WHERE odometer > 0)
GROUP BY car_model
