SELECT date, state, count(*) AS listings, avg(price) AS mean_price FROM listings_obt GROUP BY date, state
