-- Fields in which a device's newest report differs from the catalog.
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
), newest AS (
    SELECT * FROM polled WHERE key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY is_ap, key ORDER BY seen_at DESC, reply_id DESC, place DESC) = 1
), pairs AS (
    SELECT h.id AS device_id, n.seen_at AS reported_at, unnest([
        {'field': 'serial', 'old_value': h.serial, 'new_value': n.serial},
        {'field': 'primary_ip4', 'old_value': split_part(i.address, '/', 1), 'new_value': n.address},
        {'field': 'site', 'old_value': s.name, 'new_value': n.site},
        {'field': 'status', 'old_value': h.status, 'new_value': CASE WHEN h.is_ap THEN 'online' END},
        {'field': 'SiteTag', 'old_value': h.custom_fields['SiteTag'], 'new_value': n.site_tag},
        {'field': 'WLC', 'old_value': h.custom_fields['WLC'], 'new_value': n.wlc}]) AS f
    FROM (SELECT * FROM held QUALIFY count(*) OVER (PARTITION BY is_ap, key) = 1) h
    JOIN newest n ON n.is_ap = h.is_ap AND n.key = h.key
    LEFT JOIN ip_addresses i ON i.id = h.primary_ip4_id
    LEFT JOIN sites s ON s.id = h.site_id
)
SELECT device_id, f.field, f.old_value, f.new_value, reported_at
FROM pairs WHERE f.new_value <> '' AND f.new_value IS DISTINCT FROM f.old_value
