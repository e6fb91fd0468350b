-- Each access-point device with its lowest-id interface named GigabitEthernet0, if any.
WITH aps AS (
    SELECT d.id FROM devices d JOIN device_roles r ON r.id = d.role_id
    WHERE r.slug = 'wireless-access-point'
),
ifaces AS (
    SELECT device_id, min(id) AS interface_id FROM interfaces
    WHERE name = 'GigabitEthernet0' GROUP BY device_id
)
SELECT a.id AS device_id, i.interface_id, i.interface_id IS NULL AS missing
FROM aps a LEFT JOIN ifaces i ON i.device_id = a.id
