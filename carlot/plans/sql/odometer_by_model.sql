SELECT car_model, quantile_cont(odometer, 0.5) AS median_odometer
FROM listings_obt GROUP BY car_model ORDER BY median_odometer, car_model
