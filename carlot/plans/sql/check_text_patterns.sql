SELECT 'price_regex' AS rule, price, odometer, date FROM listing_cards
WHERE NOT regexp_matches(price, '^\$[0-9]{1,3}(,[0-9]{3})*$')
UNION ALL SELECT 'price_not_regex', price, odometer, date FROM listing_cards WHERE regexp_matches(price, '[A-Za-z]')
UNION ALL SELECT 'odometer_regex_any', price, odometer, date FROM listing_cards
WHERE NOT (regexp_matches(odometer, 'km$') OR regexp_matches(odometer, '^N/A$'))
UNION ALL SELECT 'odometer_not_regex_any', price, odometer, date FROM listing_cards
WHERE regexp_matches(odometer, '^[0-9]') AND regexp_matches(odometer, 'km$')
UNION ALL SELECT 'odometer_like', price, odometer, date FROM listing_cards WHERE NOT (odometer LIKE '%km')
UNION ALL SELECT 'odometer_not_like', price, odometer, date FROM listing_cards WHERE odometer LIKE '0km'
UNION ALL SELECT 'odometer_like_any', price, odometer, date FROM listing_cards
WHERE NOT (odometer LIKE '%km' OR odometer LIKE 'N/A')
