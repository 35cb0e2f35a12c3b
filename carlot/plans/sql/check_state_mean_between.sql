SELECT state, avg(price) AS mean_price FROM listings_staging GROUP BY state
HAVING NOT (avg(price) >= 5000 AND avg(price) <= 60000)
