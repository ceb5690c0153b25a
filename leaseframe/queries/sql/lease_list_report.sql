SELECT h.lease_id, h.unit_id, u.property_id, l.name AS lease_name, l.status, l.lease_start, l.lease_end,
    u.name AS unit_name, u.city, u.total_square_footage, t.name AS tenant_name, u.property_name
FROM lettings h
JOIN live_leases l ON l.id = h.lease_id
JOIN live_tenants t ON t.id = h.primary_tenant_id
JOIN placed_units u ON u.id = h.unit_id
