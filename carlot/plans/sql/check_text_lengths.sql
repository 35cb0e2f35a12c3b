SELECT 'state_length_between' AS rule, * FROM listing_cards WHERE NOT (length(state) BETWEEN 2 AND 3)
UNION ALL
SELECT 'year_length_equal' AS rule, * FROM listing_cards WHERE length(year) <> 4
