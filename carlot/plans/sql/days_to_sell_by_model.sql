SELECT car_model, count(*) AS removed_listings,
       quantile_cont(last_seen - first_seen + 1, 0.5) AS median_days_listed,
       avg(last_seen - first_seen + 1) AS mean_days_listed
FROM listing_days_on_market
WHERE last_seen < (SELECT max(date) FROM listings_staging)
GROUP BY car_model
