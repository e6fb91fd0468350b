-- Stable ids of the sites the sheet adds: the first 15 hex digits of MD5('sites' US name) as a number.
WITH new_sites AS (
    SELECT DISTINCT Site AS name FROM inventory_sheet
    WHERE Site IS NOT NULL AND Site NOT IN ('NA', 'N/A', 'null', 'NULL', 'nan', 'n/a', '#N/A', '')
      AND Site NOT IN (SELECT name FROM sites)
)
SELECT name, ('0x' || substr(md5('sites' || chr(31) || name), 1, 15))::BIGINT AS id FROM new_sites
