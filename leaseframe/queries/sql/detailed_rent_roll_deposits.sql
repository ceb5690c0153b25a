SELECT a.property_id, a.unit_id, u.name AS unit_name, a.area, u.available, h.lease_id, l.name AS lease_name,
    coalesce(l.tenant_name, 'Vacant') AS tenant_name, l.move_in, l.lease_end, coalesce(d.held, 0) AS deposit_held
FROM unit_area_as_of a
JOIN live_units u ON u.id = a.unit_id AND u.status = 'active'
LEFT JOIN in_term_lease_units h ON h.unit_id = a.unit_id
LEFT JOIN placed_leases l ON l.id = h.lease_id
LEFT JOIN deposit_held d ON d.lease_id = h.lease_id AND d.unit_name = u.name
