-- Unknown AP site tags per controller site, with the parent site a person named and a state.
WITH elements AS (
    SELECT DISTINCT ON (reply_id, seq) reply_id, seq, wlc, wlc_site, polled_at, xml FROM ap_replies
),
records AS (
    SELECT reply_id, seq, wlc, wlc_site,
           replace(replace(replace(replace(replace(nullif(regexp_extract(xml, '<model>([^<]*)</model>', 1), ''),
               '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&') AS model,
           replace(replace(replace(replace(replace(nullif(regexp_extract(xml, '<site-tag-name>([^<]*)</site-tag-name>', 1), ''),
               '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&') AS tag
    FROM elements
),
final AS (
    SELECT sheet, key, value FROM (
        SELECT sheet, key, value,
               row_number() OVER (PARTITION BY sheet, key ORDER BY decided_at DESC, value DESC) AS rn
        FROM review_decisions) WHERE rn = 1
),
unknown_tags AS (
    SELECT DISTINCT r.wlc_site, r.tag FROM records r
    WHERE r.tag IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM site_locations l JOIN sites s ON s.id = l.site_id
                      WHERE s.name = r.wlc_site AND l.name = r.tag)
),
tag_state AS (
    SELECT u.wlc_site, u.tag, nullif(trim(f.value), '') AS parent_site,
           CASE WHEN nullif(trim(f.value), '') IS NOT NULL THEN 'create' ELSE 'pending' END AS state
    FROM unknown_tags u LEFT JOIN final f ON f.sheet = 'site_tag' AND f.key = u.tag
)
SELECT wlc_site, tag, parent_site, state FROM tag_state
