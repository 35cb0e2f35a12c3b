SELECT count(*) AS listings, avg(price) AS mean_price
FROM listings_obt WHERE car_model = 'COROLLA ' AND odometer BETWEEN 0 AND 100000
