SELECT date, state, rule, share AS value FROM (
    SELECT date, state, count(price) AS present, count(DISTINCT price) AS dist, count(price) / count(*) AS share
    FROM listing_cards GROUP BY date, state
) AS g, (VALUES ('at_least_one'), ('not_constant'), ('not_null_proportion')) AS r(rule)
WHERE (rule = 'at_least_one' AND NOT present > 0)
   OR (rule = 'not_constant' AND NOT dist <> 1)
   OR (rule = 'not_null_proportion' AND NOT (share >= 0.97 AND share <= 1))
