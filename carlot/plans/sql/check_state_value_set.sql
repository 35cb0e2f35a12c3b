SELECT 'unexpected' AS side, state AS value FROM (SELECT DISTINCT state FROM listings_staging) AS s
WHERE state IS NULL OR state NOT IN ('NSW', 'VIC', 'QLD', 'WA', 'SA', 'TAS', 'ACT', 'NT')
UNION ALL
SELECT 'missing' AS side, code AS value
FROM (VALUES ('NSW'), ('VIC'), ('QLD'), ('WA'), ('SA'), ('TAS'), ('ACT'), ('NT')) AS t(code)
WHERE code NOT IN (SELECT state FROM listings_staging WHERE state IS NOT NULL)
