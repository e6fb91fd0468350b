-- Reported AP names paired with every access-point device of that exact name.
WITH names AS (
    SELECT DISTINCT replace(replace(replace(replace(replace(regexp_extract(xml, '<name>([^<]*)</name>', 1), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&') AS ap_name FROM ap_replies WHERE xml LIKE '%<name>%'
)
SELECT n.ap_name, d.id AS device_id, d.site_id
FROM names n JOIN devices d ON d.name = n.ap_name
JOIN device_roles r ON r.id = d.role_id AND r.slug = 'wireless-access-point'
