-- One outcome per switch record for the second stage of the controller import.
WITH replies AS (
    SELECT DISTINCT ON (reply_id) reply_id, fetched_at, response FROM controller_replies
),
entries AS (
    SELECT reply_id, fetched_at, unnest(range(len(response))) AS i, response FROM replies
),
records AS (
    SELECT reply_id, CAST(i AS INTEGER) AS position, fetched_at,
           response[i + 1].hostname AS hostname, response[i + 1].managementIpAddress AS ip,
           response[i + 1].platformId AS label
    FROM entries WHERE response[i + 1].family = 'Switches and Hubs'
),
final AS (
    SELECT sheet, key, value FROM (
        SELECT sheet, key, value,
               row_number() OVER (PARTITION BY sheet, key ORDER BY decided_at DESC, value DESC) AS rn
        FROM review_decisions) WHERE rn = 1
),
decided AS (
    SELECT sheet, key, CASE WHEN regexp_matches(trim(value), '^[+-]?[0-9]+$')
                            THEN TRY_CAST(trim(value) AS BIGINT) END AS value_id
    FROM final
),
type_state AS (
    SELECT d.key AS label,
           CASE WHEN d.value_id = 99999 THEN 'create'
                WHEN d.value_id IN (SELECT id FROM device_types) THEN 'mapped' END AS state
    FROM decided d WHERE d.sheet = 'model_by_id'
),
location AS (
    SELECT d.key AS device_key, l.id AS location_id, l.site_id
    FROM decided d JOIN site_locations l ON l.id = d.value_id WHERE d.sheet = 'location'
),
existing AS (SELECT DISTINCT name, site_id FROM devices WHERE tenant IS NULL),
staged AS (
    SELECT r.*, loc.location_id, loc.site_id,
           coalesce(t.state, 'pending') = 'pending' AS type_pending,
           CASE WHEN r.hostname IS NULL THEN 'skipped_unnamed'
                WHEN r.ip IS NULL OR r.label IS NULL THEN 'rejected'
                WHEN coalesce(t.state, 'pending') = 'pending' OR loc.location_id IS NULL THEN 'needs_review'
                WHEN EXISTS (SELECT 1 FROM existing e WHERE e.name = r.hostname AND e.site_id = loc.site_id)
                    THEN 'skipped_existing'
           END AS stage
    FROM records r
    LEFT JOIN type_state t ON t.label = r.label
    LEFT JOIN location loc ON loc.device_key = r.hostname || '/' || r.ip
),
firsts AS (
    SELECT hostname, site_id, min((fetched_at, reply_id, position)) AS first_key
    FROM staged WHERE stage IS NULL GROUP BY hostname, site_id
)
SELECT s.reply_id, s.position, s.hostname,
       coalesce(s.stage, CASE WHEN (s.fetched_at, s.reply_id, s.position) = f.first_key
                              THEN 'created' ELSE 'skipped_duplicate' END) AS outcome,
       CASE WHEN s.stage IN ('rejected', 'needs_review') THEN
            CASE WHEN s.ip IS NULL THEN 'managementIpAddress'
                 WHEN s.label IS NULL THEN 'platformId'
                 WHEN s.type_pending THEN 'type' ELSE 'location' END END AS reason,
       s.location_id
FROM staged s LEFT JOIN firsts f ON f.hostname = s.hostname AND f.site_id IS NOT DISTINCT FROM s.site_id
