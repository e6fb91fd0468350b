-- Replies, elements and sheet lines that landed more than once, with their copy counts.
SELECT 'controller' AS source, CAST(reply_id AS VARCHAR) AS ref, count(*) AS copies
FROM controller_replies GROUP BY reply_id HAVING count(*) > 1
UNION ALL
SELECT 'ap', CAST(reply_id AS VARCHAR) || ':' || CAST(seq AS VARCHAR), count(*)
FROM ap_replies GROUP BY reply_id, seq HAVING count(*) > 1
UNION ALL
SELECT 'sheet', source_file || ':' || CAST(line_no AS VARCHAR), count(*)
FROM inventory_sheet
GROUP BY source_file, line_no, Name, ManagementIP, DeviceType, SerialNumber, Custom_SWVer,
         Custom_Function, Site, Location, AreaRoom, Comments
HAVING count(*) > 1
