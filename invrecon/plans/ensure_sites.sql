-- Sheet sites the catalog lacks (exact name), created as planned.
SELECT DISTINCT CASE WHEN Site IN ('NA', 'N/A', 'null', 'NULL', 'nan', 'n/a', '#N/A', '') THEN NULL ELSE Site END AS name, 'planned' AS status
FROM inventory_sheet
WHERE CASE WHEN Site IN ('NA', 'N/A', 'null', 'NULL', 'nan', 'n/a', '#N/A', '') THEN NULL ELSE Site END IS NOT NULL AND Site NOT IN (SELECT name FROM sites)
