-- Periods of equal controller, site tag and software version per access point, over single polls.
WITH e AS (
    SELECT DISTINCT reply_id, seq, wlc, polled_at, nullif(replace(replace(replace(replace(replace(regexp_extract(xml, '<name>([^<]*)</name>', 1), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS ap_name,
           nullif(replace(replace(replace(replace(replace(regexp_extract(xml, '<site-tag-name>([^<]*)</site-tag-name>', 1), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS site_tag,
           nullif(replace(replace(replace(replace(replace(regexp_extract(xml, '<sw-version>([^<]*)</sw-version>', 1), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS sw_version
    FROM ap_replies
), polls AS (
    SELECT * FROM e WHERE ap_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY reply_id, ap_name ORDER BY seq) = 1
), marked AS (
    SELECT *, coalesce(lag(false) OVER w, true)
              OR lag(wlc) OVER w IS DISTINCT FROM wlc OR lag(site_tag) OVER w IS DISTINCT FROM site_tag
              OR lag(sw_version) OVER w IS DISTINCT FROM sw_version AS begins
    FROM polls WINDOW w AS (PARTITION BY ap_name ORDER BY polled_at, reply_id)
), numbered AS (
    SELECT *, CAST(sum(begins::INT) OVER (PARTITION BY ap_name ORDER BY polled_at, reply_id) AS INT) AS period
    FROM marked
), periods AS (
    SELECT ap_name, period, any_value(wlc) AS wlc, any_value(site_tag) AS site_tag, any_value(sw_version) AS sw_version,
           min(polled_at) AS valid_from, count(*) AS n_polls
    FROM numbered GROUP BY ap_name, period
)
SELECT ap_name, period, wlc, site_tag, sw_version, valid_from,
       lead(valid_from) OVER (PARTITION BY ap_name ORDER BY period) AS valid_to, n_polls
FROM periods
