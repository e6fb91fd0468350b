-- Catalog devices whose role has the access-point slug.
SELECT d.id, d.name, d.site_id, d.location_id
FROM devices d JOIN device_roles r ON r.id = d.role_id
WHERE r.slug = 'wireless-access-point'
