-- Switch-family entries of distinct controller replies.
WITH replies AS (SELECT DISTINCT ON (reply_id) * FROM controller_replies),
entries AS (
    SELECT reply_id, unnest(range(0, len(response))) AS position, response FROM replies
),
flat AS (
    SELECT reply_id, CAST(position AS INTEGER) AS position, response[position + 1] AS e FROM entries
)
SELECT reply_id, position, e.hostname AS hostname, e.managementIpAddress AS managementIpAddress,
       e.platformId AS platformId, e.role AS role
FROM flat WHERE e.family = 'Switches and Hubs'
