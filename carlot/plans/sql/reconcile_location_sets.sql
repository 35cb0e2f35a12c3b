SELECT 'a_minus_b' AS which_diff, * FROM (
    SELECT suburb, state FROM listings_staging EXCEPT SELECT suburb, state FROM locations_staging) AS a
UNION ALL
SELECT 'b_minus_a', * FROM (
    SELECT suburb, state FROM locations_staging EXCEPT SELECT suburb, state FROM listings_staging) AS b
