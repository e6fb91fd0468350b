-- Open decisions of all three feeds with the number of feed rows each blocks.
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
final AS (
    SELECT sheet, key, value FROM (
        SELECT sheet, key, value,
               row_number() OVER (PARTITION BY sheet, key ORDER BY decided_at DESC, value DESC) AS rn
        FROM review_decisions) WHERE rn = 1
),
rank_choice AS (
    SELECT key AS label, CASE WHEN regexp_matches(trim(value), '^[+-]?[0-9]+$')
                              THEN TRY_CAST(trim(value) AS BIGINT) END AS r
    FROM final WHERE sheet = 'model_by_rank'
),
csv_counts AS (SELECT label, count(*) AS n FROM lines WHERE label IS NOT NULL GROUP BY label),
csv_pending AS (
    SELECT c.label, c.n FROM csv_counts c LEFT JOIN rank_choice ch USING (label)
    WHERE c.label NOT IN (SELECT label FROM stored) AND c.label NOT IN (SELECT label FROM auto)
      AND NOT coalesce(ch.r BETWEEN 1 AND 15 OR ch.r = 99, false)
),
elements AS (SELECT DISTINCT ON (reply_id, seq) reply_id, seq, wlc_site, xml FROM ap_replies),
ap_records AS (
    SELECT wlc_site,
           replace(replace(replace(replace(replace(nullif(regexp_extract(xml, '<model>([^<]*)</model>', 1), ''),
               '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&') AS model,
           replace(replace(replace(replace(replace(nullif(regexp_extract(xml, '<site-tag-name>([^<]*)</site-tag-name>', 1), ''),
               '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&') AS tag
    FROM elements
),
ap_counts AS (SELECT model AS label, count(*) AS n FROM ap_records WHERE model IS NOT NULL GROUP BY model),
ap_pending AS (
    SELECT c.label, c.n FROM ap_counts c LEFT JOIN rank_choice ch USING (label)
    WHERE c.label NOT IN (SELECT label FROM model_mappings WHERE feed = 'ap')
      AND NOT EXISTS (SELECT 1 FROM device_types t
                      WHERE length(t.model) > 0 AND (contains(t.model, c.label) OR contains(c.label, t.model)))
      AND NOT coalesce(ch.r BETWEEN 1 AND 5 OR ch.r = 99, false)
),
replies AS (SELECT DISTINCT ON (reply_id) reply_id, response FROM controller_replies),
ctl_entries AS (SELECT unnest(response) AS e FROM replies),
ctl AS (
    SELECT e.hostname || '/' || e.managementIpAddress AS device_key
    FROM ctl_entries WHERE e.family = 'Switches and Hubs'
),
location_ok AS (
    SELECT f.key AS device_key FROM final f JOIN site_locations l
      ON regexp_matches(trim(f.value), '^[+-]?[0-9]+$') AND l.id = TRY_CAST(trim(f.value) AS BIGINT)
    WHERE f.sheet = 'location'
),
unknown_tags AS (
    SELECT DISTINCT r.wlc_site, r.tag FROM ap_records r
    WHERE r.tag IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM site_locations l JOIN sites s ON s.id = l.site_id
                      WHERE s.name = r.wlc_site AND l.name = r.tag)
),
pending_tags AS (
    SELECT u.wlc_site, u.tag FROM unknown_tags u
    WHERE NOT EXISTS (SELECT 1 FROM final f WHERE f.sheet = 'site_tag' AND f.key = u.tag
                      AND length(trim(f.value)) > 0)
)
SELECT 'model' AS kind, 'csv' AS feed, label AS item, n AS n_blocked FROM csv_pending
UNION ALL
SELECT 'model', 'ap', label, n FROM ap_pending
UNION ALL
SELECT 'location', 'controller', device_key, count(*) FROM ctl
WHERE device_key IS NOT NULL AND device_key NOT IN (SELECT device_key FROM location_ok) GROUP BY device_key
UNION ALL
SELECT 'site_tag', 'ap', r.tag, count(*) FROM ap_records r
WHERE (r.wlc_site, r.tag) IN (SELECT (wlc_site, tag) FROM pending_tags) GROUP BY r.tag
