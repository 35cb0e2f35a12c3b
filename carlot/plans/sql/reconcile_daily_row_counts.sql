SELECT date, rule, raw_rows, staged_rows, failures FROM (
    SELECT coalesce(r.date, s.date) AS date, coalesce(r.v, 0) AS raw_rows, coalesce(s.v, 0) AS staged_rows
    FROM (SELECT date, count(*) AS v FROM listing_cards GROUP BY date) AS r
    FULL JOIN (SELECT strftime(date, '%Y-%m-%d') AS date, count(*) AS v FROM listings_staging GROUP BY 1) AS s
    ON r.date = s.date
) AS j, LATERAL (
    SELECT 'equal_rowcount' AS rule, abs(raw_rows - staged_rows) AS failures
    UNION ALL SELECT 'equal_times_factor', abs(raw_rows - 2 * staged_rows)
    UNION ALL SELECT 'fewer_rows_than', CASE WHEN staged_rows >= raw_rows THEN staged_rows - raw_rows + 1 ELSE 0 END
) AS x
WHERE failures > 0
