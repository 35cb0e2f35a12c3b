SELECT * FROM listing_cards
WHERE NOT (price IS NULL AND odometer IS NULL)
  AND (price IS NULL OR odometer IS NULL OR price = odometer)
