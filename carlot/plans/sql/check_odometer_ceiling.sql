SELECT * FROM listings_staging WHERE NOT (odometer <= 1000000)
