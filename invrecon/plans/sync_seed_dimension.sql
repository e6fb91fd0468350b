-- Makers the sheet already uses (kept), plus every other declared maker (created).
WITH declared AS (
    SELECT DISTINCT manufacturer AS name FROM device_types UNION SELECT 'Corvane'
),
labels AS (
    SELECT DISTINCT DeviceType AS label FROM inventory_sheet
    WHERE DeviceType NOT IN ('NA', 'N/A', 'null', 'NULL', 'nan', 'n/a', '#N/A', '')
),
target AS (
    SELECT DISTINCT manufacturer AS name FROM device_types WHERE part_number IN (SELECT label FROM labels)
)
SELECT name, false AS created FROM target
UNION ALL
SELECT name, true FROM declared WHERE name NOT IN (SELECT name FROM target)
