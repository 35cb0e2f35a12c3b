SELECT state, car_model, state_mean_price, national_benchmark,
       state_mean_price - national_benchmark AS price_gap,
       CASE WHEN national_benchmark = 0 THEN NULL ELSE state_mean_price / national_benchmark END AS price_ratio
FROM (
    SELECT state, car_model, avg(price) AS state_mean_price, avg(avg_price_national) AS national_benchmark
    FROM listings_obt GROUP BY state, car_model
) AS g
