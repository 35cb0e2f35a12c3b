SELECT car_model, count(*) AS listings, avg(price) AS mean_price FROM listings_obt GROUP BY car_model
