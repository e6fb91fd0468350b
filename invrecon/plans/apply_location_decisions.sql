-- Each switch record's decided location (an existing location id) and that location's site.
WITH replies AS (
    SELECT DISTINCT ON (reply_id) reply_id, response FROM controller_replies
),
entries AS (SELECT reply_id, unnest(range(len(response))) AS i, response FROM replies),
records AS (
    SELECT reply_id, CAST(i AS INTEGER) AS position,
           response[i + 1].hostname || '/' || response[i + 1].managementIpAddress AS device_key
    FROM entries WHERE response[i + 1].family = 'Switches and Hubs'
),
final AS (
    SELECT key, value FROM (
        SELECT key, value, row_number() OVER (PARTITION BY key ORDER BY decided_at DESC, value DESC) AS rn
        FROM review_decisions WHERE sheet = 'location') WHERE rn = 1
),
decided AS (
    SELECT f.key, l.id AS location_id, l.site_id
    FROM final f JOIN site_locations l
      ON regexp_matches(trim(f.value), '^[+-]?[0-9]+$') AND l.id = TRY_CAST(trim(f.value) AS BIGINT)
)
SELECT r.reply_id, r.position, d.location_id, d.site_id,
       CASE WHEN d.location_id IS NULL THEN 'pending' ELSE 'mapped' END AS state
FROM records r LEFT JOIN decided d ON d.key = r.device_key
