SELECT year, car_model, type, suburb, state, price, odometer,
       min(date) AS first_seen, max(date) AS last_seen, count(DISTINCT date) AS days_seen
FROM listings_staging GROUP BY year, car_model, type, suburb, state, price, odometer
