-- Per reported AP name: first and last poll, number of polls and controllers, latest controller.
WITH e AS (
    SELECT DISTINCT ON (reply_id, seq) reply_id, wlc, polled_at,
           CASE WHEN xml LIKE '%<name>%' THEN replace(replace(replace(replace(replace(regexp_extract(xml, '<name>([^<]*)</name>', 1), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&') END AS ap_name
    FROM ap_replies
)
SELECT ap_name, min(polled_at) AS first_polled, max(polled_at) AS last_polled,
       count(DISTINCT reply_id) AS n_polls, count(DISTINCT wlc) AS n_controllers,
       first(wlc ORDER BY polled_at DESC, reply_id DESC) AS last_wlc
FROM e WHERE ap_name IS NOT NULL GROUP BY ap_name
