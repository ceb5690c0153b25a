SELECT i.id AS insurance_id, i.lease_id, lu.unit_id, i.insurance_type, i.company AS insurer, i.policy_number,
    i.effective_date, i.expiration_date, i.insurance_value, i.email_to, l.name AS lease_name, u.name AS unit_name,
    l.property_name, l.tenant_name
FROM policies i
JOIN placed_leases l ON l.id = i.lease_id AND l.has_tenant
JOIN live_lease_units lu ON lu.lease_id = l.id
JOIN live_units u ON u.id = lu.unit_id
WHERE year(i.expiration_date) = 2025
