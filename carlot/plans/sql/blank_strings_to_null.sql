SELECT nullif(date, '') AS date, nullif(price, '') AS price, nullif(odometer, '') AS odometer, nullif(year, '') AS year,
       nullif(car_model, '') AS car_model, nullif(type, '') AS type, nullif(suburb, '') AS suburb, nullif(state, '') AS state
FROM listing_cards
