SELECT 'suburb' AS "column", * FROM listing_cards
WHERE regexp_replace(suburb, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') = ''
UNION ALL
SELECT 'type' AS "column", * FROM listing_cards
WHERE regexp_replace(type, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') = ''
