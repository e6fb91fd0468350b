-- Sheet labels with a containment match: first candidate by model then id, and the count.
WITH labels AS (
    SELECT DISTINCT DeviceType AS label FROM inventory_sheet
    WHERE DeviceType IS NOT NULL AND DeviceType NOT IN ('NA', 'N/A', 'null', 'NULL', 'nan', 'n/a', '#N/A', '')
),
pairs AS (
    SELECT l.label, t.id, t.model, t.part_number
    FROM labels l JOIN device_types t
      ON length(t.part_number) > 0
     AND (contains(l.label, t.part_number) OR contains(t.part_number, l.label))
)
SELECT label,
       first(id ORDER BY model, id) AS device_type_id,
       first(part_number ORDER BY model, id) AS part_number,
       count(*) AS n_perfect,
       first(part_number ORDER BY model, id) = label AS is_equal
FROM pairs GROUP BY label
