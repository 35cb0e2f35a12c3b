SELECT date, n, diff, z FROM (
    SELECT date, n, diff, CASE WHEN sd IS NULL OR sd = 0 THEN NULL ELSE (diff - mean) / sd END AS z
    FROM (
        SELECT date, n, diff, avg(diff) OVER w AS mean, stddev_samp(diff) OVER w AS sd
        FROM (
            SELECT date, n, metric - coalesce(lag(metric) OVER (ORDER BY date), 0) AS diff
            FROM (SELECT date, count(*) AS n, CASE WHEN count(*) > 0 THEN ln(count(*)) ELSE 0 END AS metric
                  FROM listing_cards GROUP BY date) AS m
        ) AS d
        WINDOW w AS (ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
    ) AS s
) AS zz
WHERE date >= '2024-06-17' AND date < '2024-07-01' AND abs(z) > 3
