-- First sighting of each (car, location, price, odometer), counting only dates on which the location was known.
SELECT d.date_key, c.car_key, l.location_key, f.price, f.odometer
FROM (
    SELECT s.year, s.car_model, s.type, s.suburb, s.state, s.price, s.odometer, min(s.date) AS date
    FROM listings_staging AS s
    JOIN location_first_seen AS k ON s.suburb = k.suburb AND s.state = k.state AND k.first_date <= s.date
    GROUP BY s.year, s.car_model, s.type, s.suburb, s.state, s.price, s.odometer
) AS f
JOIN date_dim AS d ON d.date = f.date
JOIN car_dim AS c ON c.year = f.year AND c.car_model = f.car_model AND c.type = f.type
JOIN location_dim AS l ON l.suburb = f.suburb AND l.state = f.state
