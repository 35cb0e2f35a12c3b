SELECT car_model, rule, value FROM (
    SELECT car_model,
           CAST(min(price) AS DOUBLE) AS "min", CAST(max(price) AS DOUBLE) AS "max", CAST(sum(price) AS DOUBLE) AS "sum",
           avg(price) AS "mean", stddev_samp(price) AS "stdev", quantile_cont(price, 0.5) AS "median",
           quantile_cont(price, 0.9) AS "p90"
    FROM listings_obt GROUP BY car_model
) UNPIVOT (value FOR rule IN ("min", "max", "sum", "mean", "stdev", "median", "p90"))
WHERE (rule = 'min' AND NOT value >= 1000) OR (rule = 'max' AND NOT value <= 150000)
   OR (rule = 'sum' AND NOT (value >= 1 AND value <= 1e12)) OR (rule = 'mean' AND NOT (value >= 8000 AND value <= 90000))
   OR (rule = 'stdev' AND NOT value <= 40000) OR (rule = 'median' AND NOT (value >= 5000 AND value <= 90000))
   OR (rule = 'p90' AND NOT value <= 120000)
