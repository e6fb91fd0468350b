-- AP model labels with a four-digit series, paired with every type whose model contains that series.
WITH elements AS (SELECT DISTINCT ON (reply_id, seq) xml FROM ap_replies),
labels AS (
    SELECT DISTINCT replace(replace(replace(replace(replace(
               nullif(regexp_extract(xml, '<model>([^<]*)</model>', 1), ''),
               '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&') AS label
    FROM elements
),
series AS (
    SELECT label, nullif(regexp_extract(label, '([0-9]{4})', 1), '') AS series FROM labels WHERE label IS NOT NULL
)
SELECT s.label, s.series, t.id AS device_type_id, t.model
FROM series s JOIN device_types t ON contains(t.model, s.series)
WHERE s.series IS NOT NULL
