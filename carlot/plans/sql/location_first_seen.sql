-- Geocoded pairs with the first scrape date on which a raw card showed them.
SELECT s.suburb, s.state, CAST(s.first_date AS DATE) AS first_date, g.latitude, g.longitude
FROM (
    SELECT upper(suburb) AS suburb, state, min(date) AS first_date
    FROM listing_cards WHERE suburb IS NOT NULL GROUP BY upper(suburb), state
) AS s
JOIN gazetteer_best AS g ON s.suburb = g.suburb AND s.state = g.state
