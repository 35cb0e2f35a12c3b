SELECT w.week_start, s.state, coalesce(c.n, 0) AS new_listings, c.mean_price
FROM (SELECT CAST(t AS DATE) AS week_start
      FROM range(TIMESTAMP '2023-12-31', TIMESTAMP '2024-07-01', INTERVAL 7 DAY) AS r(t)) AS w
CROSS JOIN (SELECT DISTINCT l.state FROM listing_fact AS f JOIN location_dim AS l ON f.location_key = l.location_key) AS s
LEFT JOIN (
    SELECT CAST(d.date - CAST(dayofweek(d.date) AS INTEGER) AS DATE) AS week_start, l.state,
           count(*) AS n, avg(f.price) AS mean_price
    FROM listing_fact AS f JOIN date_dim AS d ON f.date_key = d.date_key
    JOIN location_dim AS l ON f.location_key = l.location_key
    GROUP BY 1, 2
) AS c ON c.week_start = w.week_start AND c.state = s.state
