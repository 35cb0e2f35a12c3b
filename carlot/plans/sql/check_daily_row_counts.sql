SELECT date, rule, n_rows, expected FROM (
    SELECT r.date, r.n_rows, coalesce(s.c, 0) AS staged
    FROM (SELECT date, count(*) AS n_rows FROM listing_cards WHERE state IS NOT NULL GROUP BY date) AS r
    LEFT JOIN (SELECT strftime(date, '%Y-%m-%d') AS date, count(*) AS c FROM listings_staging GROUP BY 1) AS s
    ON r.date = s.date
) AS j, LATERAL (
    SELECT 'between' AS rule, CAST(CASE WHEN n_rows < 1 THEN 1 ELSE 400000 END AS BIGINT) AS expected
    WHERE NOT (n_rows BETWEEN 1 AND 400000)
    UNION ALL
    SELECT 'equal', CAST(staged AS BIGINT) WHERE n_rows <> staged
) AS x
