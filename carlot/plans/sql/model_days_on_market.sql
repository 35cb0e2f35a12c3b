SELECT car_model, count(*) AS listings, quantile_cont(days_seen, 0.5) AS median_days_seen,
       avg(days_seen) AS mean_days_seen, count(*) FILTER (WHERE days_seen = 1) / count(*) AS single_day_share
FROM listing_days_on_market GROUP BY car_model
