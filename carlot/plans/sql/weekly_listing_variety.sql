SELECT d.date, count(DISTINCT f.car_key) AS cars, count(DISTINCT f.location_key) AS locations
FROM date_dim AS d
LEFT JOIN (SELECT f.*, e.date FROM listing_fact AS f JOIN date_dim AS e ON e.date_key = f.date_key) AS f
    ON f.date BETWEEN d.date - 6 AND d.date
GROUP BY d.date
