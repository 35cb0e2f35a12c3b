-- Scrape dates keyed 1, 2, 3, ... in date order.
SELECT CAST(row_number() OVER (ORDER BY date) AS BIGINT) AS date_key, date
FROM (SELECT DISTINCT date FROM listings_staging) AS d
