-- Named, non-comment sheet lines with the feed's value rules: lower-cased name, '' serial, 'TBD' room.
WITH cells AS (
    SELECT source_file, line_no, Name AS raw_name,
           CASE WHEN Name IN ('NA', 'N/A', 'null', 'NULL', 'nan', 'n/a', '#N/A', '') THEN NULL ELSE Name END AS name,
           CASE WHEN SerialNumber IN ('NA', 'N/A', 'null', 'NULL', 'nan', 'n/a', '#N/A', '') THEN NULL ELSE SerialNumber END AS serial,
           CASE WHEN AreaRoom IN ('NA', 'N/A', 'null', 'NULL', 'nan', 'n/a', '#N/A', '') THEN NULL ELSE AreaRoom END AS area_room,
           CASE WHEN Site IN ('NA', 'N/A', 'null', 'NULL', 'nan', 'n/a', '#N/A', '') THEN NULL ELSE Site END AS site,
           CASE WHEN Location IN ('NA', 'N/A', 'null', 'NULL', 'nan', 'n/a', '#N/A', '') THEN NULL ELSE Location END AS location,
           CASE WHEN DeviceType IN ('NA', 'N/A', 'null', 'NULL', 'nan', 'n/a', '#N/A', '') THEN NULL ELSE DeviceType END AS device_type,
           CASE WHEN ManagementIP IN ('NA', 'N/A', 'null', 'NULL', 'nan', 'n/a', '#N/A', '') THEN NULL ELSE ManagementIP END AS management_ip
    FROM inventory_sheet
)
SELECT source_file, line_no, lower(name) AS name, coalesce(serial, '') AS serial,
       coalesce(area_room, 'TBD') AS area_room, site, location, device_type, management_ip
FROM cells
WHERE name IS NOT NULL AND NOT coalesce(starts_with(raw_name, '#'), false)
