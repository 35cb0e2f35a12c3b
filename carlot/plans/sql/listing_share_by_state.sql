SELECT state, listings, 100.0 * listings / sum(listings) OVER () AS share_pct
FROM (SELECT state, count(*) AS listings FROM listings_obt GROUP BY state) AS c
