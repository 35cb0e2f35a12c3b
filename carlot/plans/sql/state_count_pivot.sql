SELECT car_model,
       sum(CASE WHEN state = 'NSW' THEN 1 ELSE 0 END) AS "NSW", sum(CASE WHEN state = 'VIC' THEN 1 ELSE 0 END) AS "VIC",
       sum(CASE WHEN state = 'QLD' THEN 1 ELSE 0 END) AS "QLD", sum(CASE WHEN state = 'WA' THEN 1 ELSE 0 END) AS "WA",
       sum(CASE WHEN state = 'SA' THEN 1 ELSE 0 END) AS "SA", sum(CASE WHEN state = 'TAS' THEN 1 ELSE 0 END) AS "TAS",
       sum(CASE WHEN state = 'ACT' THEN 1 ELSE 0 END) AS "ACT", sum(CASE WHEN state = 'NT' THEN 1 ELSE 0 END) AS "NT"
FROM listings_staging GROUP BY car_model
