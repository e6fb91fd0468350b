-- Exact distinct model labels and AP names per controller (the estimates must come within 5%).
WITH elements AS (SELECT DISTINCT ON (reply_id, seq) wlc, xml FROM ap_replies),
records AS (
    SELECT wlc,
           nullif(regexp_extract(xml, '<model>([^<]*)</model>', 1), '') AS model,
           nullif(regexp_extract(xml, '<name>([^<]*)</name>', 1), '') AS ap_name
    FROM elements
)
SELECT wlc, CAST(count(DISTINCT model) AS DOUBLE) AS n_labels, CAST(count(DISTINCT ap_name) AS DOUBLE) AS n_aps
FROM records GROUP BY wlc
