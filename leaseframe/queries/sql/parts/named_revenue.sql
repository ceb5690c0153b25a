-- Five years of monthly revenue of leases with a tenant, under the names that the reports group by.
SELECT p.company_relation_id, p.name AS property_name, l.name AS lease_name, l.lease_start, l.lease_end,
    t.name AS tenant_name, s.item_id, s.property_id, s.lease_id, s.day, s.revenue
FROM scheduled s
JOIN live_leases l ON l.id = s.lease_id
JOIN live_tenants t ON t.id = l.primary_tenant_id
JOIN live_properties p ON p.id = s.property_id
WHERE NOT s.holdover AND year(s.day) >= 2026
