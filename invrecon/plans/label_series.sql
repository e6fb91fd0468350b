-- Distinct AP model leaves of distinct elements with their first run of four digits.
WITH e AS (SELECT DISTINCT ON (reply_id, seq) xml FROM ap_replies),
m AS (
    SELECT DISTINCT replace(replace(replace(replace(replace(
               regexp_extract(xml, '<model>([^<]*)</model>', 1),
               '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&') AS label
    FROM e WHERE xml LIKE '%<model>%'
)
SELECT label, nullif(regexp_extract(label, '([0-9]{4})', 1), '') AS series FROM m
