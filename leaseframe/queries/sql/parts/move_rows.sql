-- The lease-unit rows whose lease has a tenant and whose lease and unit belong to one company.
SELECT l.* EXCLUDE (id, name), l.id AS lease_id, l.name AS lease_name, lu.unit_id, u.name AS unit_name,
    u.status = 'active' AS is_active
FROM live_lease_units lu
JOIN placed_leases l ON l.id = lu.lease_id AND l.has_tenant
JOIN placed_units u ON u.id = lu.unit_id AND u.company_relation_id = l.company_relation_id
