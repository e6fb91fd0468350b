-- Catalog rows whose references point at nothing or disagree with each other.
SELECT 'site_locations' AS table_name, l.id AS row_id, 'site_id' AS "check"
FROM site_locations l WHERE l.site_id IS NOT NULL AND l.site_id NOT IN (SELECT id FROM sites)
UNION ALL
SELECT 'devices', d.id, 'site_id' FROM devices d
WHERE d.site_id IS NOT NULL AND d.site_id NOT IN (SELECT id FROM sites)
UNION ALL
SELECT 'devices', d.id, 'device_type_id' FROM devices d
WHERE d.device_type_id IS NOT NULL AND d.device_type_id NOT IN (SELECT id FROM device_types)
UNION ALL
SELECT 'devices', d.id, 'role_id' FROM devices d
WHERE d.role_id IS NOT NULL AND d.role_id NOT IN (SELECT id FROM device_roles)
UNION ALL
SELECT 'devices', d.id, 'location_id' FROM devices d
WHERE d.location_id IS NOT NULL AND d.location_id NOT IN (SELECT id FROM site_locations)
UNION ALL
SELECT 'devices', d.id, 'primary_ip4_id' FROM devices d
WHERE d.primary_ip4_id IS NOT NULL AND d.primary_ip4_id NOT IN (SELECT id FROM ip_addresses)
UNION ALL
SELECT 'interfaces', i.id, 'device_id' FROM interfaces i
WHERE i.device_id IS NOT NULL AND i.device_id NOT IN (SELECT id FROM devices)
UNION ALL
SELECT 'ip_addresses', a.id, 'assigned_object_id' FROM ip_addresses a
WHERE a.assigned_object_type = 'dcim.interface' AND a.assigned_object_id IS NOT NULL
  AND a.assigned_object_id NOT IN (SELECT id FROM interfaces)
UNION ALL
SELECT 'devices', d.id, 'location_id_site' FROM devices d JOIN site_locations l ON l.id = d.location_id
WHERE l.site_id IS DISTINCT FROM d.site_id
UNION ALL
SELECT 'devices', d.id, 'primary_ip4_id_owner'
FROM devices d JOIN ip_addresses a ON a.id = d.primary_ip4_id
LEFT JOIN interfaces i ON i.id = a.assigned_object_id
WHERE NOT coalesce(a.assigned_object_type = 'dcim.interface' AND i.device_id IS NOT DISTINCT FROM d.id, false)
