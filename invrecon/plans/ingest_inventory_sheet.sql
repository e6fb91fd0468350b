-- Sheet lines as text with NA tokens nulled; comment lines and lines with no value dropped.
WITH cells AS (
    SELECT source_file, line_no, Name AS raw_name,
           CASE WHEN Name IN ('NA', 'N/A', 'null', 'NULL', 'nan', 'n/a', '#N/A', '') THEN NULL ELSE Name END AS name,
           CASE WHEN ManagementIP IN ('NA', 'N/A', 'null', 'NULL', 'nan', 'n/a', '#N/A', '') THEN NULL ELSE ManagementIP END AS management_ip,
           CASE WHEN DeviceType IN ('NA', 'N/A', 'null', 'NULL', 'nan', 'n/a', '#N/A', '') THEN NULL ELSE DeviceType END AS device_type,
           CASE WHEN SerialNumber IN ('NA', 'N/A', 'null', 'NULL', 'nan', 'n/a', '#N/A', '') THEN NULL ELSE SerialNumber END AS serial_number,
           CASE WHEN Custom_SWVer IN ('NA', 'N/A', 'null', 'NULL', 'nan', 'n/a', '#N/A', '') THEN NULL ELSE Custom_SWVer END AS sw_version,
           CASE WHEN Custom_Function IN ('NA', 'N/A', 'null', 'NULL', 'nan', 'n/a', '#N/A', '') THEN NULL ELSE Custom_Function END AS function,
           CASE WHEN Site IN ('NA', 'N/A', 'null', 'NULL', 'nan', 'n/a', '#N/A', '') THEN NULL ELSE Site END AS site,
           CASE WHEN Location IN ('NA', 'N/A', 'null', 'NULL', 'nan', 'n/a', '#N/A', '') THEN NULL ELSE Location END AS location,
           CASE WHEN AreaRoom IN ('NA', 'N/A', 'null', 'NULL', 'nan', 'n/a', '#N/A', '') THEN NULL ELSE AreaRoom END AS area_room,
           CASE WHEN Comments IN ('NA', 'N/A', 'null', 'NULL', 'nan', 'n/a', '#N/A', '') THEN NULL ELSE Comments END AS comments
    FROM inventory_sheet
)
SELECT source_file, line_no, name, management_ip, device_type, serial_number, sw_version, function,
       site, location, area_room, comments
FROM cells
WHERE NOT coalesce(starts_with(raw_name, '#'), false)
  AND coalesce(name, management_ip, device_type, serial_number, sw_version, function, site,
               location, area_room, comments) IS NOT NULL
