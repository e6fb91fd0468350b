-- Every sheet line with its site id and the id of the location of that name within that site.
WITH lines AS (
    SELECT source_file, line_no,
           CASE WHEN Site IN ('NA', 'N/A', 'null', 'NULL', 'nan', 'n/a', '#N/A', '') THEN NULL ELSE Site END AS site,
           CASE WHEN Location IN ('NA', 'N/A', 'null', 'NULL', 'nan', 'n/a', '#N/A', '') THEN NULL ELSE Location END AS location
    FROM inventory_sheet
)
SELECT l.source_file, l.line_no, s.id AS site_id, loc.id AS location_id
FROM lines l
LEFT JOIN sites s ON s.name = l.site
LEFT JOIN site_locations loc ON loc.site_id = s.id AND loc.name = l.location
