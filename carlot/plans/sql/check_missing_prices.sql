SELECT * FROM listing_cards WHERE date >= '2024-04-01' AND price IS NULL
