-- Slope of log price on year within variants, from deviations from each variant's means.
SELECT car_model, count(*) AS listings,
       CASE WHEN sum(age * age) > 1e-9 THEN exp(-sum(age * level) / sum(age * age)) END AS yearly_retention
FROM (
    SELECT car_model, year - avg(year) OVER variant AS age, ln(price) - avg(ln(price)) OVER variant AS level
    FROM listings_obt WHERE price > 0
    WINDOW variant AS (PARTITION BY car_model, type)
)
GROUP BY car_model
