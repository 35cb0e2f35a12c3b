SELECT column_total, expected_total FROM
    (SELECT CAST(sum("NSW" + "VIC" + "QLD" + "WA" + "SA" + "TAS" + "ACT" + "NT") AS BIGINT) AS column_total FROM state_count_pivot) AS a,
    (SELECT count(*) AS expected_total FROM listings_staging
     WHERE state IN ('NSW', 'VIC', 'QLD', 'WA', 'SA', 'TAS', 'ACT', 'NT')) AS b
WHERE column_total <> expected_total
