-- Serials that all sources together attach to more than one name or site.
WITH raw AS (
    SELECT 'catalog' AS source, d.name, d.serial, s.name AS site FROM devices d LEFT JOIN sites s ON s.id = d.site_id
    UNION ALL SELECT 'sheet', Name, SerialNumber, Site FROM inventory_sheet WHERE Name IS NULL OR Name NOT LIKE '#%'
    UNION ALL SELECT 'controller', e.hostname, e.serialNumber, NULL
    FROM (SELECT unnest(response) AS e FROM controller_replies)
    UNION ALL SELECT 'ap', nullif(replace(replace(replace(replace(replace(regexp_extract(xml, '<name>([^<]*)</name>', 1), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), ''),
                     nullif(replace(replace(replace(replace(replace(regexp_extract(xml, '<wtp-serial-num>([^<]*)</wtp-serial-num>', 1), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), ''), wlc_site
    FROM ap_replies
    UNION ALL SELECT 'scan', device_name, serial, site FROM asset_scans
), claims AS (
    SELECT DISTINCT lower(CASE WHEN trim(serial) NOT IN ('NA', 'N/A', 'null', 'NULL', 'nan', 'n/a', '#N/A', '') THEN trim(serial) END) AS serial, source,
           CASE WHEN source = 'controller' THEN nullif(split_part(lower(CASE WHEN trim(name) NOT IN ('NA', 'N/A', 'null', 'NULL', 'nan', 'n/a', '#N/A', '') THEN trim(name) END), '.', 1), '')
                ELSE lower(CASE WHEN trim(name) NOT IN ('NA', 'N/A', 'null', 'NULL', 'nan', 'n/a', '#N/A', '') THEN trim(name) END) END AS name,
           lower(CASE WHEN trim(site) NOT IN ('NA', 'N/A', 'null', 'NULL', 'nan', 'n/a', '#N/A', '') THEN trim(site) END) AS site
    FROM raw
), spread AS (
    SELECT serial, count(DISTINCT name) AS n_names, count(DISTINCT site) AS n_sites
    FROM claims WHERE serial IS NOT NULL GROUP BY serial
)
SELECT serial, source, name, site, n_names, n_sites FROM claims JOIN spread USING (serial) WHERE n_names > 1 OR n_sites > 1
