-- Leases with a property of their own, and their tenant if they have one.
SELECT l.* EXCLUDE (company_relation_id), p.name AS property_name, p.company_relation_id,
    t.id IS NOT NULL AS has_tenant, t.name AS tenant_name, t.email AS tenant_email, t.balance AS tenant_balance
FROM live_leases l
JOIN live_properties p ON p.id = l.property_id
LEFT JOIN live_tenants t ON t.id = l.primary_tenant_id
