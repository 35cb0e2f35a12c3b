SELECT date, state, count(*) AS cards FROM listing_cards GROUP BY date, state
