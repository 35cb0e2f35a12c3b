-- Fact rows first seen on 2024-06-30, with their keys and natural values.
SELECT f.date_key, f.car_key, f.location_key, c.year, c.car_model, c.type, l.suburb, l.state, f.price, f.odometer
FROM listing_fact AS f
JOIN date_dim AS d ON f.date_key = d.date_key
JOIN car_dim AS c ON f.car_key = c.car_key
JOIN location_dim AS l ON f.location_key = l.location_key
WHERE d.date = DATE '2024-06-30'
