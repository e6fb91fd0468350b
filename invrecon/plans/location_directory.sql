-- Every location whose site exists, with its id and its site's name.
SELECT l.name AS location, l.id AS location_id, s.name AS site
FROM site_locations l JOIN sites s ON s.id = l.site_id
