SELECT CAST(rank AS INTEGER) AS rank, car_model, listings FROM (
    SELECT car_model, listings, row_number() OVER (ORDER BY listings DESC, car_model) AS rank
    FROM (SELECT car_model, count(*) AS listings FROM listings_obt GROUP BY car_model) AS c
) AS r WHERE rank <= 5
