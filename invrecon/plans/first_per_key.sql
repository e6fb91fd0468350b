-- First named, non-comment line per (lower-cased name, site), with the key's line count.
WITH lines AS (
    SELECT source_file, line_no,
           lower(CASE WHEN Name IN ('NA', 'N/A', 'null', 'NULL', 'nan', 'n/a', '#N/A', '') THEN NULL ELSE Name END) AS name,
           CASE WHEN Site IN ('NA', 'N/A', 'null', 'NULL', 'nan', 'n/a', '#N/A', '') THEN NULL ELSE Site END AS site
    FROM inventory_sheet
    WHERE NOT coalesce(starts_with(Name, '#'), false)
)
SELECT name, site,
       first(source_file ORDER BY source_file, line_no) AS source_file,
       first(line_no ORDER BY source_file, line_no) AS line_no,
       count(*) AS n_lines
FROM lines WHERE name IS NOT NULL
GROUP BY name, site
