SELECT year, car_model, type, suburb, state, odometer, price, lower_bound, upper_bound FROM (
    SELECT *, lead(lower_bound) OVER p AS next_lower, lead(1) OVER p AS has_next
    FROM (SELECT year, car_model, type, suburb, state, odometer, price,
                 first_seen AS lower_bound, last_seen + 1 AS upper_bound FROM listing_days_on_market) AS s
    WINDOW p AS (PARTITION BY year, car_model, type, suburb, state, odometer ORDER BY lower_bound, upper_bound)
) AS w
WHERE NOT (lower_bound IS NOT NULL AND upper_bound IS NOT NULL AND lower_bound < upper_bound
           AND (has_next IS NULL OR coalesce(upper_bound <= next_lower, false)))
