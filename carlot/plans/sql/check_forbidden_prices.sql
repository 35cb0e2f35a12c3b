SELECT price, count(*) AS n_records FROM listing_cards WHERE price IN ('POA', 'Drive Away', 'Call') GROUP BY price
