SELECT date,
       CAST(dayofmonth(date) AS INTEGER) AS day_of_month, CAST(dayofyear(date) AS INTEGER) AS day_of_year,
       CAST(dayofweek(date) + 1 AS INTEGER) AS day_of_week, CAST(isodow(date) AS INTEGER) AS iso_day_of_week,
       strftime(date, '%a') AS day_name, strftime(date, '%b') AS month_name,
       CAST(date - CAST(dayofweek(date) AS INTEGER) AS DATE) AS week_start,
       CAST(date - CAST(dayofweek(date) AS INTEGER) + 6 AS DATE) AS week_end,
       CAST(floor((dayofyear(date) + 7 - (dayofweek(date) + 1)) / 7) AS INTEGER) AS week_of_year,
       CAST(date_trunc('week', date) AS DATE) AS iso_week_start,
       CAST(date_trunc('week', date) + INTERVAL 6 DAY AS DATE) AS iso_week_end,
       CAST(weekofyear(date) AS INTEGER) AS iso_week_of_year
FROM (SELECT DISTINCT date FROM listings_staging) AS d
