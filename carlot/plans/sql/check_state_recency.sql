SELECT state, max(date) AS latest FROM listings_staging WHERE date <= DATE '2024-06-30'
GROUP BY state HAVING max(date) < DATE '2024-06-28'
