SELECT state, suburb, n, (n - m) / sd AS z
FROM (SELECT state, suburb, count(*) AS n FROM listings_staging GROUP BY state, suburb) AS g,
     (SELECT avg(n) AS m, stddev_samp(n) AS sd
      FROM (SELECT count(*) AS n FROM listings_staging GROUP BY state, suburb) AS c) AS s
WHERE abs((n - m) / sd) > 3
