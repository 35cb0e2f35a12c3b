SELECT date, rule, value FROM (
    SELECT date,
           CAST(count(DISTINCT state) AS DOUBLE) AS state_count_equal,
           CAST(count(DISTINCT state) AS DOUBLE) AS state_count_above,
           CAST(count(DISTINCT state) AS DOUBLE) AS state_count_below,
           CAST(count(DISTINCT suburb) AS DOUBLE) AS suburb_count_between,
           CASE WHEN count(price) = 0 THEN NULL ELSE count(DISTINCT price) / count(price) END AS price_unique_share
    FROM listing_cards GROUP BY date
) UNPIVOT (value FOR rule IN (state_count_equal, state_count_above, state_count_below, suburb_count_between, price_unique_share))
WHERE (rule = 'state_count_equal' AND value <> 8) OR (rule = 'state_count_above' AND NOT value > 6)
   OR (rule = 'state_count_below' AND NOT value < 9)
   OR (rule = 'suburb_count_between' AND NOT (value >= 50 AND value <= 100000))
   OR (rule = 'price_unique_share' AND NOT (value >= 0.001 AND value <= 0.5))
