-- Fact rows of the three months up to 2024-06-30 with dimensions and national and state mean prices.
SELECT date_key, car_key, location_key, date, suburb, state, geolocation, year, car_model, type, price, odometer,
       avg(price) OVER (PARTITION BY year, car_model) AS avg_price_national,
       avg(price) OVER (PARTITION BY state, year, car_model) AS avg_price_state
FROM (
    SELECT f.date_key, f.car_key, f.location_key, d.date, l.suburb, l.state, l.geolocation,
           c.year, c.car_model, c.type, f.price, f.odometer
    FROM listing_fact AS f
    JOIN date_dim AS d ON f.date_key = d.date_key
    JOIN car_dim AS c ON f.car_key = c.car_key
    JOIN location_dim AS l ON f.location_key = l.location_key
    WHERE d.date >= DATE '2024-03-30'
) AS recent
