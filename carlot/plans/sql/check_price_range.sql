SELECT * FROM listings_staging WHERE NOT (price >= 1000 AND price <= 150000)
