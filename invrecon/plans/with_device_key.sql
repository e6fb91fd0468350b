-- hostname/ip key of every entry of distinct controller replies (null if either part is null).
WITH replies AS (SELECT DISTINCT ON (reply_id) * FROM controller_replies),
entries AS (
    SELECT reply_id, unnest(range(0, len(response))) AS position, response FROM replies
)
SELECT reply_id, CAST(position AS INTEGER) AS position,
       response[position + 1].hostname || '/' || response[position + 1].managementIpAddress AS device_key
FROM entries
