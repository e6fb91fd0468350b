-- Distinct AP elements of every controller with the controller, its site name and site id.
WITH e AS (SELECT DISTINCT ON (reply_id, seq) * FROM ap_replies)
SELECT e.reply_id, e.seq,
       CASE WHEN e.xml LIKE '%<name>%' THEN replace(replace(replace(replace(replace(regexp_extract(e.xml, '<name>([^<]*)</name>', 1), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&') END AS ap_name,
       e.wlc, e.wlc_site, s.id AS site_id
FROM e LEFT JOIN sites s ON s.name = e.wlc_site
