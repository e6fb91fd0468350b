-- Distinct (site, location) pairs of all sheet lines, dropping only all-null pairs.
WITH p AS (
    SELECT CASE WHEN Site IN ('NA', 'N/A', 'null', 'NULL', 'nan', 'n/a', '#N/A', '') THEN NULL ELSE Site END AS site,
           CASE WHEN Location IN ('NA', 'N/A', 'null', 'NULL', 'nan', 'n/a', '#N/A', '') THEN NULL ELSE Location END AS location
    FROM inventory_sheet
)
SELECT DISTINCT site, location, (site IS NULL) <> (location IS NULL) AS half_null
FROM p WHERE site IS NOT NULL OR location IS NOT NULL
