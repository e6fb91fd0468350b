-- Location review sheet rows: the location directory, then one pending slot per switch hostname/ip.
WITH replies AS (SELECT DISTINCT ON (reply_id) reply_id, response FROM controller_replies),
entries AS (SELECT unnest(response) AS e FROM replies),
keys AS (
    SELECT DISTINCT e.hostname || '/' || e.managementIpAddress AS device_key
    FROM entries WHERE e.family = 'Switches and Hubs'
)
SELECT 'directory' AS kind,
       '#Location `' || format('{:<32}', l.name) || '` of site `' || format('{:<20}', coalesce(s.name, 'None'))
           || '` is locationId ' || CAST(l.id AS VARCHAR) AS line,
       l.id AS ref_id
FROM site_locations l LEFT JOIN sites s ON s.id = l.site_id
UNION ALL
SELECT 'device', '  ' || device_key || ': locationId', CAST(NULL AS BIGINT)
FROM keys WHERE device_key IS NOT NULL
