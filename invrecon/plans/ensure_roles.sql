-- Distinct roles of switch records, marked created when no role has that exact name.
WITH replies AS (SELECT DISTINCT ON (reply_id) reply_id, response FROM controller_replies),
roles AS (
    SELECT DISTINCT e.role AS role
    FROM (SELECT unnest(response) AS e FROM replies)
    WHERE e.family = 'Switches and Hubs' AND e.role IS NOT NULL
)
SELECT r.role, NOT EXISTS (SELECT 1 FROM device_roles d WHERE d.name = r.role) AS created
FROM roles r
