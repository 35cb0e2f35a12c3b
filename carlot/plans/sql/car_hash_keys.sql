SELECT car_key, year, car_model, type,
       md5(coalesce(CAST(year AS VARCHAR), '') || '-' || coalesce(car_model, '') || '-' || coalesce(type, '')) AS car_hash
FROM car_dim
