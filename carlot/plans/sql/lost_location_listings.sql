-- Staged listings whose location was not known on their own date.
SELECT s.*
FROM listings_staging AS s
LEFT JOIN location_first_seen AS k ON s.suburb = k.suburb AND s.state = k.state
WHERE k.first_date IS NULL OR k.first_date > s.date
