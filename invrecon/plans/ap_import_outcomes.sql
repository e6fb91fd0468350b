-- One outcome per (wlc, AP name) for the access-point import, from the landed elements.
WITH elements AS (
    SELECT DISTINCT ON (reply_id, seq) reply_id, seq, wlc, wlc_site, polled_at, xml
    FROM ap_replies
),
records AS (
    SELECT reply_id, seq, wlc, wlc_site, polled_at,
           replace(replace(replace(replace(replace(nullif(regexp_extract(xml, '<name>([^<]*)</name>', 1), ''),
               '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&') AS ap_name,
           replace(replace(replace(replace(replace(nullif(regexp_extract(xml, '<model>([^<]*)</model>', 1), ''),
               '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&') AS model,
           replace(replace(replace(replace(replace(nullif(regexp_extract(xml, '<site-tag-name>([^<]*)</site-tag-name>', 1), ''),
               '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&') AS tag
    FROM elements
),
reports AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY wlc, ap_name
                                     ORDER BY polled_at DESC, reply_id DESC, seq ASC) AS rn
        FROM records) WHERE rn = 1
),
parent AS (
    SELECT key AS tag, nullif(trim(value), '') AS parent_site FROM (
        SELECT key, value, row_number() OVER (PARTITION BY key ORDER BY decided_at DESC, value DESC) AS rn
        FROM review_decisions WHERE sheet = 'site_tag') WHERE rn = 1
),
known_location AS (
    SELECT s.name AS wlc_site, l.name AS tag
    FROM site_locations l JOIN sites s ON s.id = l.site_id
),
stored AS (
    SELECT label, first(device_type_id ORDER BY seq) AS device_type_id
    FROM model_mappings WHERE feed = 'ap' GROUP BY label
),
labels AS (SELECT DISTINCT model AS label FROM records WHERE model IS NOT NULL),
auto AS (
    SELECT l.label, first(t.id ORDER BY t.model, t.id) AS device_type_id
    FROM labels l JOIN device_types t
      ON length(t.model) > 0 AND (contains(t.model, l.label) OR contains(l.label, t.model))
    GROUP BY l.label
),
resolved AS (
    SELECT l.label, coalesce(s.device_type_id, a.device_type_id) AS device_type_id
    FROM labels l LEFT JOIN stored s ON s.label = l.label LEFT JOIN auto a ON a.label = l.label
),
ap_names AS (
    SELECT DISTINCT d.name FROM devices d JOIN device_roles r ON r.id = d.role_id
    WHERE r.slug = 'wireless-access-point'
),
staged AS (
    SELECT r.wlc, r.ap_name, r.wlc_site, m.device_type_id,
           CASE WHEN r.ap_name IS NULL THEN 'skipped_unnamed'
                WHEN r.ap_name IN (SELECT name FROM ap_names) THEN 'skipped_existing'
                WHEN r.model IS NULL THEN 'rejected'
                WHEN r.tag IS NULL OR NOT (EXISTS (SELECT 1 FROM known_location k
                                                   WHERE k.wlc_site = r.wlc_site AND k.tag = r.tag)
                                           OR p.parent_site = r.wlc_site) THEN 'rejected'
                WHEN m.device_type_id IS NULL THEN 'needs_review'
           END AS stage,
           CASE WHEN r.model IS NULL THEN 'model' ELSE 'location' END AS reject_reason
    FROM reports r
    LEFT JOIN resolved m ON m.label = r.model
    LEFT JOIN parent p ON p.tag = r.tag
),
firsts AS (
    SELECT ap_name, wlc_site, min(wlc) AS first_wlc FROM staged WHERE stage IS NULL
    GROUP BY ap_name, wlc_site
)
SELECT s.wlc, s.ap_name,
       coalesce(s.stage, CASE WHEN s.wlc = f.first_wlc THEN 'created' ELSE 'skipped_duplicate' END) AS outcome,
       CASE WHEN s.stage = 'rejected' THEN s.reject_reason
            WHEN s.stage = 'needs_review' THEN 'model' END AS reason,
       s.device_type_id
FROM staged s LEFT JOIN firsts f ON f.ap_name = s.ap_name AND f.wlc_site = s.wlc_site
