SELECT o.id AS clause_id, o.lease_id, o.lease_category, o.notification_date, o.expiration_date, o.sent, o.description,
    o.property_manager_email, l.property_name, l.tenant_name, u.name AS unit_name, l.status AS lease_status
FROM lease_options o
JOIN placed_leases l ON l.id = o.lease_id
JOIN live_lease_units lu ON lu.lease_id = l.id
JOIN live_units u ON u.id = lu.unit_id
WHERE o.deleted_at IS NULL AND o.expiration_date BETWEEN DATE '2025-01-02' AND DATE '2025-12-30'
QUALIFY row_number() OVER (PARTITION BY o.id ORDER BY u.name NULLS LAST) = 1
