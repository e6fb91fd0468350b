-- The match store after appending this sheet's new automatic matches, seq continuing in label order.
WITH lines AS (
    SELECT source_file, line_no, starts_with(Name, '#') AS is_comment,
           CASE WHEN Name IN ('NA', 'N/A', 'null', 'NULL', 'nan', 'n/a', '#N/A', '') THEN NULL ELSE Name END AS nm,
           CASE WHEN DeviceType IN ('NA', 'N/A', 'null', 'NULL', 'nan', 'n/a', '#N/A', '') THEN NULL ELSE DeviceType END AS label,
           CASE WHEN Site IN ('NA', 'N/A', 'null', 'NULL', 'nan', 'n/a', '#N/A', '') THEN NULL ELSE Site END AS site,
           CASE WHEN Location IN ('NA', 'N/A', 'null', 'NULL', 'nan', 'n/a', '#N/A', '') THEN NULL ELSE Location END AS location,
           CASE WHEN ManagementIP IN ('NA', 'N/A', 'null', 'NULL', 'nan', 'n/a', '#N/A', '') THEN NULL ELSE ManagementIP END AS management_ip,
           CASE WHEN SerialNumber IN ('NA', 'N/A', 'null', 'NULL', 'nan', 'n/a', '#N/A', '') THEN NULL ELSE SerialNumber END AS serial_number,
           CASE WHEN AreaRoom IN ('NA', 'N/A', 'null', 'NULL', 'nan', 'n/a', '#N/A', '') THEN NULL ELSE AreaRoom END AS area_room
    FROM inventory_sheet
),
labels AS (SELECT DISTINCT label FROM lines WHERE label IS NOT NULL),
stored AS (
    SELECT label, first(device_type_id ORDER BY seq) AS id
    FROM model_mappings WHERE feed = 'csv' GROUP BY label
),
auto AS (
    SELECT l.label, first(t.id ORDER BY t.model, t.id) AS id
    FROM labels l JOIN device_types t
      ON length(t.part_number) > 0
     AND (contains(l.label, t.part_number) OR contains(t.part_number, l.label))
    GROUP BY l.label
),
resolved AS (
    SELECT l.label, coalesce(s.id, a.id) AS device_type_id
    FROM labels l LEFT JOIN stored s USING (label) LEFT JOIN auto a USING (label)
),
staged AS (
    SELECT ln.*, lower(ln.nm) AS name, r.device_type_id,
           CASE WHEN ln.site IS NULL THEN 'Site' WHEN ln.location IS NULL THEN 'Location'
                WHEN ln.label IS NULL THEN 'DeviceType' END AS reject_reason,
           CASE WHEN ln.nm IS NULL OR coalesce(ln.is_comment, false) THEN 'skipped_unnamed'
                WHEN ln.site IS NULL OR ln.location IS NULL OR ln.label IS NULL THEN 'rejected'
                WHEN r.device_type_id IS NULL THEN 'needs_review'
                WHEN EXISTS (SELECT 1 FROM devices d
                             WHERE d.name = lower(ln.nm) AND d.site_id = st.id
                               AND d.tenant IS NOT DISTINCT FROM 'Operations') THEN 'skipped_existing'
           END AS stage
    FROM lines ln
    LEFT JOIN resolved r ON r.label = ln.label
    LEFT JOIN sites st ON st.name = ln.site
),
outcomes AS (
    SELECT *,
           coalesce(stage, CASE WHEN row_number() OVER (PARTITION BY name, site, stage IS NULL
                                                        ORDER BY source_file, line_no) = 1
                                THEN 'created' ELSE 'skipped_duplicate' END) AS outcome,
           CASE WHEN stage = 'rejected' THEN reject_reason
                WHEN stage = 'needs_review' THEN 'DeviceType' END AS reason
    FROM staged
),
new_rows AS (
    SELECT a.label, t.part_number AS matched_value, a.id AS device_type_id
    FROM auto a JOIN device_types t ON t.id = a.id
    WHERE a.label NOT IN (SELECT label FROM model_mappings WHERE feed = 'csv')
)
SELECT feed, label, matched_value, device_type_id, seq FROM model_mappings
UNION ALL
SELECT 'csv', label, matched_value, device_type_id,
       (SELECT coalesce(max(seq), 0) FROM model_mappings) + row_number() OVER (ORDER BY label)
FROM new_rows
