-- The final cell per review sheet and key, its whole-number reading and its state.
WITH final AS (
    SELECT sheet, key, value, decided_at FROM (
        SELECT *, row_number() OVER (PARTITION BY sheet, key ORDER BY decided_at DESC, value DESC) AS rn
        FROM review_decisions) WHERE rn = 1
),
read AS (
    SELECT *, CASE WHEN regexp_matches(trim(value), '^[+-]?[0-9]+$')
                   THEN TRY_CAST(trim(value) AS BIGINT) END AS value_id
    FROM final
)
SELECT sheet, key, value, value_id,
       CASE WHEN sheet = 'model_by_id' AND value_id = 99999 THEN 'create'
            WHEN sheet = 'model_by_id' AND value_id IS NOT NULL THEN 'mapped'
            WHEN sheet = 'model_by_rank' AND value_id = 99 THEN 'create'
            WHEN sheet = 'model_by_rank' AND value_id BETWEEN 1 AND 15 THEN 'mapped'
            WHEN sheet = 'location' AND value_id IS NOT NULL THEN 'mapped'
            WHEN sheet = 'site_tag' AND length(trim(value)) > 0 THEN 'mapped'
            ELSE 'pending' END AS state,
       decided_at
FROM read
