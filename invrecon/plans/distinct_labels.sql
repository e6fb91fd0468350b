-- Distinct sheet model labels with the number of lines carrying each.
SELECT DeviceType AS label, count(*) AS n_rows
FROM inventory_sheet
WHERE DeviceType IS NOT NULL AND DeviceType NOT IN ('NA', 'N/A', 'null', 'NULL', 'nan', 'n/a', '#N/A', '')
GROUP BY DeviceType
