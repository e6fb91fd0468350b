-- Latest reported record per hostname (fetched_at, then reply_id, then the lower position) and its reply count.
WITH replies AS (SELECT DISTINCT ON (reply_id) reply_id, fetched_at, response FROM controller_replies),
entries AS (SELECT reply_id, fetched_at, unnest(range(len(response))) AS i, response FROM replies),
records AS (
    SELECT reply_id, CAST(i AS INTEGER) AS position, fetched_at,
           response[i + 1].hostname AS hostname, response[i + 1].managementIpAddress AS managementIpAddress,
           response[i + 1].platformId AS platformId, response[i + 1].role AS role,
           response[i + 1].family AS family, response[i + 1].serialNumber AS serialNumber
    FROM entries
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY hostname ORDER BY fetched_at DESC, reply_id DESC, position ASC) AS rn,
           count(DISTINCT reply_id) OVER (PARTITION BY hostname) AS n_replies
    FROM records WHERE hostname IS NOT NULL
)
SELECT hostname, managementIpAddress, platformId, role, family, serialNumber, fetched_at, n_replies
FROM ranked WHERE rn = 1
