-- Site/location pairs the sheet names that the catalog lacks, created as planned, at sites that exist or that
-- can be created: those whose slug is not empty, not taken and not that of an earlier new name.
WITH lines AS (
    SELECT DISTINCT
           CASE WHEN Site IN ('NA', 'N/A', 'null', 'NULL', 'nan', 'n/a', '#N/A', '') THEN NULL ELSE Site END AS site,
           CASE WHEN Location IN ('NA', 'N/A', 'null', 'NULL', 'nan', 'n/a', '#N/A', '') THEN NULL ELSE Location END AS location
    FROM inventory_sheet
),
new_sites AS (
    SELECT site, regexp_replace(regexp_replace(regexp_replace(lower(strip_accents(site)),
               '([0-9]),([0-9])', '\1\2', 'g'), '[^a-z0-9]+', '-', 'g'), '^-+|-+$', '', 'g') AS slug
    FROM (SELECT DISTINCT site FROM lines WHERE site IS NOT NULL AND site NOT IN (SELECT name FROM sites))
),
usable AS (
    SELECT name AS site FROM sites
    UNION ALL
    SELECT min(site) FROM new_sites WHERE slug <> '' AND slug NOT IN (SELECT slug FROM sites) GROUP BY slug
)
SELECT DISTINCT p.site, p.location, 'planned' AS status
FROM lines p JOIN usable u ON u.site = p.site
WHERE p.location IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM site_locations l JOIN sites s ON s.id = l.site_id
                  WHERE s.name = p.site AND l.name = p.location)
