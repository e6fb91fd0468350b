-- Sheet sites (NA tokens null) that no catalog site is named exactly.
SELECT DISTINCT Site AS name FROM inventory_sheet
WHERE Site IS NOT NULL AND Site NOT IN ('NA', 'N/A', 'null', 'NULL', 'nan', 'n/a', '#N/A', '')
  AND Site NOT IN (SELECT name FROM sites WHERE name IS NOT NULL)
