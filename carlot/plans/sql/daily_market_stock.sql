-- Each date's cars against those of the latest earlier date, counted per state.
SELECT * FROM (
    WITH cars AS (
        SELECT date, year, car_model, type, suburb, state, odometer, min(price) AS price
        FROM listings_staging WHERE date IS NOT NULL
        GROUP BY date, year, car_model, type, suburb, state, odometer
    ),
    days AS (SELECT date, lag(date) OVER (ORDER BY date) AS before FROM (SELECT DISTINCT date FROM cars)),
    both_days AS (
        SELECT d.date, d.before, coalesce(n.state, o.state) AS state, n.date AS now, o.date AS earlier, n.price, o.price AS old_price
        FROM cars AS n
        FULL JOIN (SELECT c.*, d.date AS next_date FROM cars AS c JOIN days AS d ON d.before = c.date) AS o
            ON n.date = o.next_date AND n.year = o.year AND n.car_model = o.car_model AND n.type = o.type
            AND n.suburb = o.suburb AND n.state = o.state AND n.odometer = o.odometer
        JOIN days AS d ON d.date = coalesce(n.date, o.next_date)
    )
    SELECT d.date, s.state, count(b.now) AS cars, avg(b.price) AS mean_price,
           CASE WHEN d.before IS NOT NULL THEN count(*) FILTER (b.now IS NOT NULL AND b.earlier IS NULL) END AS arrived,
           CASE WHEN d.before IS NOT NULL THEN count(*) FILTER (b.now IS NULL AND b.earlier IS NOT NULL) END AS departed,
           CASE WHEN d.before IS NOT NULL THEN count(*) FILTER (b.price <> b.old_price) END AS repriced
    FROM days AS d
    CROSS JOIN (SELECT DISTINCT state FROM listings_staging) AS s
    LEFT JOIN both_days AS b ON b.date = d.date AND b.state = s.state
    GROUP BY d.date, d.before, s.state
)
