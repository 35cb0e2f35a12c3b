SELECT date, state, cards, resolved, resolved / cards AS resolved_share
FROM (
    SELECT c.date, c.state, count(*) AS cards, count(g.suburb) AS resolved
    FROM (SELECT date, upper(suburb) AS suburb, state FROM listing_cards WHERE suburb IS NOT NULL) AS c
    LEFT JOIN gazetteer_best AS g ON c.suburb = g.suburb AND c.state = g.state
    GROUP BY c.date, c.state
) AS t
