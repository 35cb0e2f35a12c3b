SELECT g.lower_value, v.value, g.spellings
FROM (SELECT DISTINCT suburb AS value FROM listing_cards WHERE suburb IS NOT NULL) AS v
JOIN (
    SELECT lower(value) AS lower_value, count(*) AS spellings
    FROM (SELECT DISTINCT suburb AS value FROM listing_cards WHERE suburb IS NOT NULL) AS d
    GROUP BY lower(value) HAVING count(*) > 1
) AS g ON lower(v.value) = g.lower_value
