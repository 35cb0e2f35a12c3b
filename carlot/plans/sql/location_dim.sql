-- Geocoded pairs keyed by first date seen, then (suburb, state); point stored longitude first.
SELECT CAST(row_number() OVER (ORDER BY first_date, suburb, state) AS BIGINT) AS location_key,
       suburb, state, struct_pack(longitude := longitude, latitude := latitude) AS geolocation
FROM location_first_seen
