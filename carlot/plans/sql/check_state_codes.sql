SELECT * FROM listing_cards WHERE state IS NULL OR state NOT IN ('NSW', 'VIC', 'QLD', 'WA', 'SA', 'TAS', 'ACT', 'NT')
