SELECT generated_number, (generated_number - 1) * 10000 AS band_start_km
FROM range(1, (SELECT max(odometer) // 10000 + 2 FROM listings_staging)) AS t(generated_number)
