SELECT 'increasing' AS rule, date, date_key FROM (
    SELECT date, date_key, lag(date_key) OVER (ORDER BY date) AS p FROM date_dim) AS a
WHERE p IS NOT NULL AND NOT (date_key > p)
UNION ALL
SELECT 'decreasing', date, date_key FROM (
    SELECT date, date_key, lag(1000000 - date_key) OVER (ORDER BY date_key) AS p FROM date_dim) AS b
WHERE p IS NOT NULL AND NOT (1000000 - date_key < p)
UNION ALL
SELECT 'sequential_key', date, date_key FROM (
    SELECT date, date_key, lag(date_key) OVER (ORDER BY date_key) AS p FROM date_dim) AS c
WHERE p IS NOT NULL AND date_key <> p + 1
UNION ALL
SELECT 'sequential_date', date, date_key FROM (
    SELECT date, date_key, lag(date) OVER (ORDER BY date) AS p FROM date_dim) AS d
WHERE p IS NOT NULL AND date <> p + 1
