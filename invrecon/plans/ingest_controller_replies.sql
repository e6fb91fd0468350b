-- One record per response entry of each distinct reply, with its 0-based position.
WITH replies AS (
    SELECT DISTINCT ON (reply_id) reply_id, controller, fetched_at, response FROM controller_replies
),
entries AS (
    SELECT reply_id, controller, fetched_at, unnest(range(len(response))) AS i, response FROM replies
)
SELECT reply_id, CAST(i AS INTEGER) AS position, controller, fetched_at,
       response[i + 1].hostname AS hostname, response[i + 1].managementIpAddress AS managementIpAddress,
       response[i + 1].platformId AS platformId, response[i + 1].type AS type,
       response[i + 1].role AS role, response[i + 1].family AS family,
       response[i + 1].serialNumber AS serialNumber
FROM entries
