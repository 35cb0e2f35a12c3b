SELECT 'last_after_first' AS rule, year, car_model, type, suburb, state, price, odometer
FROM listing_days_on_market WHERE NOT (last_seen >= first_seen)
UNION ALL
SELECT 'single_day_equal', year, car_model, type, suburb, state, price, odometer
FROM listing_days_on_market WHERE days_seen = 1 AND NOT (last_seen = first_seen)
UNION ALL
SELECT 'state_type_pair', year, car_model, type, suburb, state, price, odometer
FROM listing_days_on_market
WHERE state = 'NT' AND NOT ((state = 'NT' AND type = 'NOT SPECIFIED') OR (state = 'NT' AND type = 'GX'))
