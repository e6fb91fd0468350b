-- Distinct non-null sheet sites (NA tokens are null) with their 1-based position in byte order.
WITH s AS (
    SELECT DISTINCT Site AS site FROM inventory_sheet
    WHERE Site IS NOT NULL AND Site NOT IN ('NA', 'N/A', 'null', 'NULL', 'nan', 'n/a', '#N/A', '')
)
SELECT site, CAST(row_number() OVER (ORDER BY site) AS INTEGER) AS pos FROM s
