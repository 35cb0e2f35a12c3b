SELECT coalesce(l.state, r.state) AS state, coalesce(l.v, 0) AS left_value, coalesce(r.v, 0) AS right_value
FROM (SELECT state, count(*) AS v FROM listings_staging WHERE date >= DATE '2024-03-30' GROUP BY state) AS l
FULL JOIN (SELECT state, count(*) AS v FROM listings_obt GROUP BY state) AS r ON l.state IS NOT DISTINCT FROM r.state
WHERE abs(coalesce(l.v, 0) - coalesce(r.v, 0)) > 0
