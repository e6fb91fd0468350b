-- Sheet labels with no csv entry in the match store, with their line counts.
SELECT DeviceType AS label, count(*) AS n_rows
FROM inventory_sheet
WHERE DeviceType IS NOT NULL AND DeviceType NOT IN ('NA', 'N/A', 'null', 'NULL', 'nan', 'n/a', '#N/A', '')
  AND DeviceType NOT IN (SELECT label FROM model_mappings WHERE feed = 'csv')
GROUP BY DeviceType
