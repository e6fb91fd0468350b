-- Reported AP names (distinct elements) that no access-point device in the catalog carries.
WITH e AS (
    SELECT DISTINCT ON (reply_id, seq) reply_id, seq,
           CASE WHEN xml LIKE '%<name>%' THEN replace(replace(replace(replace(replace(regexp_extract(xml, '<name>([^<]*)</name>', 1), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&') END AS ap_name
    FROM ap_replies
),
aps AS (
    SELECT d.name FROM devices d JOIN device_roles r ON r.id = d.role_id
    WHERE r.slug = 'wireless-access-point' AND d.name IS NOT NULL
)
SELECT ap_name, count(*) AS n_reports FROM e
WHERE ap_name IS NOT NULL AND ap_name NOT IN (SELECT name FROM aps)
GROUP BY ap_name
