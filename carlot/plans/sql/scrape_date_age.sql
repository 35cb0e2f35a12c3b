SELECT date,
       CAST(DATE '2024-06-30' - date AS BIGINT) AS days_since,
       CAST(((DATE '2024-06-30' - CAST(dayofweek(DATE '2024-06-30') AS INTEGER)) - (date - CAST(dayofweek(date) AS INTEGER))) / 7 AS BIGINT) AS weeks_since,
       CAST((2024 * 12 + 6) - (year(date) * 12 + month(date)) AS BIGINT) AS months_since
FROM (SELECT DISTINCT date FROM listings_staging) AS d
