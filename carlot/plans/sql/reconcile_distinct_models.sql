SELECT left_value, right_value FROM
    (SELECT count(DISTINCT car_model) AS left_value FROM listings_staging) AS a,
    (SELECT count(DISTINCT car_model) AS right_value FROM car_dim) AS b
WHERE left_value <> right_value
