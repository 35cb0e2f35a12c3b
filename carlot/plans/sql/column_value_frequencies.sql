SELECT CAST(row_number() OVER (ORDER BY n DESC, value NULLS FIRST) AS INTEGER) AS rank, value, n
FROM (SELECT suburb AS value, count(*) AS n FROM listing_cards GROUP BY suburb) AS c
