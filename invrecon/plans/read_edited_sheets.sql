-- The last slot per sheet and key of the edited review sheets, with the state of its value.
WITH lines AS (
    SELECT file_id, sheet, saved_at, generate_subscripts(l, 1) AS line, unnest(l) AS raw
    FROM (SELECT *, string_split(replace(content, chr(13) || chr(10), chr(10)), chr(10)) AS l FROM edited_sheets)
), slots AS (
    SELECT *, regexp_extract(txt, '^  (.*?):(\s|$)', 1) AS key,
           trim(regexp_replace(txt, '^  .*?:(\s|$)', '')) AS v
    FROM (SELECT *, regexp_replace(raw, '(^|\s)#.*$', '\1') AS txt FROM lines)
    WHERE txt LIKE '  %' AND regexp_matches(txt, '^  .*?:(\s|$)')
), last AS (
    SELECT sheet, key, saved_at,
           CASE WHEN length(v) > 1 AND v[1] = v[-1] AND v[1] IN ('"', '''') THEN v[2:-2] ELSE v END AS value
    FROM slots QUALIFY row_number() OVER (PARTITION BY sheet, key ORDER BY saved_at DESC, file_id DESC, line DESC) = 1
), judged AS (
    SELECT *, CASE WHEN regexp_full_match(value, '[0-9]+') THEN TRY_CAST(value AS BIGINT) END AS number,
           CASE WHEN value IN ('', 'CHANGE_ME', 'locationId') THEN 'pending'
                WHEN sheet = 'model_by_id' AND value = '99999' THEN 'create'
                WHEN sheet = 'model_by_id' AND number IN (SELECT id FROM device_types) THEN 'mapped'
                WHEN sheet = 'location' AND number IN (SELECT id FROM site_locations) THEN 'mapped'
                ELSE 'invalid' END AS state
    FROM last
)
SELECT sheet, key, value, CASE WHEN state = 'mapped' THEN number END AS value_id, state, saved_at FROM judged
