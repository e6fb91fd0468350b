-- Feed addresses claimed by more than one device, or already in the catalog, per feed.
WITH sheet AS (
    SELECT CASE WHEN ManagementIP IN ('NA', 'N/A', 'null', 'NULL', 'nan', 'n/a', '#N/A', '') THEN NULL ELSE ManagementIP END AS address,
           lower(CASE WHEN Name IN ('NA', 'N/A', 'null', 'NULL', 'nan', 'n/a', '#N/A', '') THEN NULL ELSE Name END) AS name,
           CASE WHEN Site IN ('NA', 'N/A', 'null', 'NULL', 'nan', 'n/a', '#N/A', '') THEN NULL ELSE Site END AS site
    FROM inventory_sheet WHERE NOT coalesce(starts_with(Name, '#'), false)
),
replies AS (SELECT DISTINCT ON (reply_id) reply_id, response FROM controller_replies),
entries AS (SELECT unnest(response) AS e FROM replies),
elements AS (SELECT DISTINCT ON (reply_id, seq) reply_id, seq, wlc, polled_at, xml FROM ap_replies),
reports AS (
    SELECT wlc, reply_id, seq, polled_at,
           replace(nullif(regexp_extract(xml, '<name>([^<]*)</name>', 1), ''), '&amp;', '&') AS name,
           nullif(regexp_extract(xml, '<ip-addr>([^<]*)</ip-addr>', 1), '') AS ip
    FROM elements
),
aps AS (
    SELECT name, ip FROM (
        SELECT *, row_number() OVER (PARTITION BY wlc, name ORDER BY polled_at DESC, reply_id DESC, seq ASC) AS rn
        FROM reports) WHERE rn = 1
),
claims AS (
    SELECT DISTINCT 'csv' AS feed, address, concat_ws('/', name, site) AS device FROM sheet
    WHERE name IS NOT NULL AND address IS NOT NULL
    UNION
    SELECT DISTINCT 'controller', e.managementIpAddress || '/32', e.hostname FROM entries
    WHERE e.family = 'Switches and Hubs' AND e.hostname IS NOT NULL AND e.managementIpAddress IS NOT NULL
    UNION
    SELECT DISTINCT 'ap', ip || '/32', name FROM aps WHERE name IS NOT NULL AND ip IS NOT NULL
),
counted AS (SELECT feed, address, count(*) AS claimants FROM claims GROUP BY feed, address),
held AS (
    SELECT a.address,
           min(CASE WHEN a.assigned_object_type = 'dcim.interface' THEN i.device_id END) AS catalog_device_id
    FROM ip_addresses a LEFT JOIN interfaces i ON i.id = a.assigned_object_id
    GROUP BY a.address
)
SELECT c.feed, c.address, c.claimants, h.address IS NOT NULL AS in_catalog, h.catalog_device_id
FROM counted c LEFT JOIN held h ON h.address = c.address
WHERE c.claimants > 1 OR h.address IS NOT NULL
