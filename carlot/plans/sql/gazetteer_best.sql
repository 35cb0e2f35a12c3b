-- One gazetteer entry per exact (suburb, state): the lowest id.
SELECT suburb, state, latitude, longitude
FROM (
    SELECT suburb, state, latitude, longitude,
           row_number() OVER (PARTITION BY suburb, state ORDER BY id) AS rn
    FROM suburb_gazetteer
) AS ranked
WHERE rn = 1
