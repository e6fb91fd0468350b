-- Catalog devices whose last report is missing or over 30 days older than the newest poll.
WITH polled AS (
    SELECT true AS is_ap, lower(nullif(replace(replace(replace(replace(replace(regexp_extract(xml, '<name>([^<]*)</name>', 1), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '')) AS key,
           polled_at AS seen_at, reply_id, -seq AS place,
           nullif(replace(replace(replace(replace(replace(regexp_extract(xml, '<wtp-serial-num>([^<]*)</wtp-serial-num>', 1), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS serial,
           nullif(replace(replace(replace(replace(replace(regexp_extract(xml, '<ip-addr>([^<]*)</ip-addr>', 1), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS address, wlc_site AS site,
           nullif(replace(replace(replace(replace(replace(regexp_extract(xml, '<site-tag-name>([^<]*)</site-tag-name>', 1), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS site_tag, wlc
    FROM ap_replies
    UNION ALL
    SELECT false, unnest([lower(e.hostname), lower(split_part(e.hostname, '.', 1))]), fetched_at, reply_id, -place,
           e.serialNumber, e.managementIpAddress, NULL, NULL, NULL
    FROM (SELECT fetched_at, reply_id, unnest(response) AS e, generate_subscripts(response, 1) AS place
          FROM controller_replies)
), held AS (
    SELECT d.*, coalesce(r.slug = 'wireless-access-point', false) AS is_ap, lower(d.name) AS key
    FROM devices d LEFT JOIN device_roles r ON r.id = d.role_id
), seen AS (SELECT is_ap, key, max(seen_at) AS last_seen FROM polled GROUP BY is_ap, key),
newest AS (SELECT greatest((SELECT max(polled_at) FROM ap_replies), (SELECT max(fetched_at) FROM controller_replies)) AS seen_at)
SELECT h.id AS device_id, h.name, h.site_id, s.last_seen
FROM held h LEFT JOIN seen s ON s.is_ap = h.is_ap AND s.key = h.key
WHERE s.last_seen IS NULL OR s.last_seen < (SELECT seen_at FROM newest) - INTERVAL 720 HOUR
