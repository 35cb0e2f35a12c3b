SELECT CAST(d AS DATE) AS date_day
FROM (SELECT min(date) AS lo, max(date) AS hi FROM listings_staging WHERE state = 'NT') AS b,
     range(CAST(b.lo AS TIMESTAMP), CAST(b.hi AS TIMESTAMP), INTERVAL 1 DAY) AS t(d)
WHERE CAST(d AS DATE) NOT IN (SELECT date FROM listings_staging WHERE state = 'NT')
