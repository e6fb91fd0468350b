-- New sheet sites with the run defaults: no region or site group, tenant Operations, time zone UTC.
SELECT DISTINCT CASE WHEN Site IN ('NA', 'N/A', 'null', 'NULL', 'nan', 'n/a', '#N/A', '') THEN NULL ELSE Site END AS name, 'planned' AS status,
       CAST(NULL AS VARCHAR) AS region_name, CAST(NULL AS VARCHAR) AS site_group,
       'Operations' AS tenant, 'UTC' AS time_zone
FROM inventory_sheet
WHERE CASE WHEN Site IN ('NA', 'N/A', 'null', 'NULL', 'nan', 'n/a', '#N/A', '') THEN NULL ELSE Site END IS NOT NULL AND Site NOT IN (SELECT name FROM sites)
