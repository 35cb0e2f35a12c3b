SELECT date AS obt_date, suburb AS obt_suburb, state AS obt_state, year AS obt_year, car_model AS obt_car_model,
       type AS obt_type, price AS obt_price, odometer AS obt_odometer,
       avg_price_national AS obt_avg_price_national, avg_price_state AS obt_avg_price_state
FROM listings_obt
