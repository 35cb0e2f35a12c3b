-- Geocoded (upper-cased raw suburb, state) pairs seen in any card.
SELECT s.suburb, s.state, g.latitude, g.longitude
FROM (SELECT DISTINCT upper(suburb) AS suburb, state FROM listing_cards WHERE suburb IS NOT NULL) AS s
JOIN gazetteer_best AS g ON s.suburb = g.suburb AND s.state = g.state
