SELECT 'id_unique' AS rule, id, CAST(NULL AS VARCHAR) AS suburb, CAST(NULL AS VARCHAR) AS state, count(*) AS n_records
FROM suburb_gazetteer WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'suburb_state_unique', CAST(NULL AS BIGINT), suburb, state, count(*)
FROM suburb_gazetteer WHERE NOT (suburb IS NULL AND state IS NULL) GROUP BY suburb, state HAVING count(*) > 1
