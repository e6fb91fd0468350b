-- Every text value of model elements over distinct AP elements, with its number of occurrences.
WITH e AS (SELECT DISTINCT ON (reply_id, seq) xml FROM ap_replies),
v AS (SELECT unnest(regexp_extract_all(xml, '<model>([^<]*)</model>', 1)) AS raw FROM e)
SELECT replace(replace(replace(replace(replace(raw, '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&') AS value, count(*) AS n FROM v GROUP BY raw
