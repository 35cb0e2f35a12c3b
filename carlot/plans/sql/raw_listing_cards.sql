SELECT date, price, odometer, year, car_model, type, suburb, state FROM listing_cards
