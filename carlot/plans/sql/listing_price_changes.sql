SELECT year, car_model, type, suburb, state, odometer, previous_date, date, previous_price, price,
       price - previous_price AS change,
       CASE WHEN previous_price = 0 THEN NULL ELSE (price - previous_price) / previous_price END AS change_ratio
FROM (
    SELECT *, lag(price) OVER w AS previous_price, lag(prices) OVER w AS previous_prices, lag(date) OVER w AS previous_date
    FROM (SELECT year, car_model, type, suburb, state, odometer, date, min(price) AS price, count(*) AS prices
          FROM listings_staging GROUP BY year, car_model, type, suburb, state, odometer, date) AS d
    WINDOW w AS (PARTITION BY year, car_model, type, suburb, state, odometer ORDER BY date)
) AS l
WHERE prices = 1 AND previous_prices = 1 AND price <> previous_price
