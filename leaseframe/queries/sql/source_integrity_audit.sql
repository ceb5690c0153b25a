SELECT 'unit_without_property' AS rule, id AS row_id FROM live_units WHERE id NOT IN (SELECT id FROM placed_units)
UNION ALL
SELECT 'lease_without_tenant', l.id FROM live_leases l ANTI JOIN live_tenants t ON t.id = l.primary_tenant_id
UNION ALL
SELECT 'lease_without_unit', l.id
FROM live_leases l
WHERE NOT EXISTS (FROM live_lease_units lu JOIN live_units u ON u.id = lu.unit_id WHERE lu.lease_id = l.id)
UNION ALL
SELECT 'lease_ends_before_start', id FROM live_leases WHERE lease_end < lease_start
UNION ALL
SELECT 'charge_off_lease', id FROM live_charges ANTI JOIN live_lease_units USING (lease_id, unit_id)
UNION ALL
SELECT 'charge_without_control', c.id
FROM live_charges c
JOIN placed_units u ON u.id = c.unit_id
ANTI JOIN item_kinds k ON k.property_id = u.property_id AND k.item_id = c.item_id
UNION ALL
SELECT 'charge_without_amount', c.id FROM live_charges c ANTI JOIN live_amounts a ON a.charge_id = c.id
UNION ALL
SELECT DISTINCT 'conflicting_amounts', c.id
FROM live_amounts a
JOIN live_amounts b USING (charge_id, effective_date)
JOIN live_charges c ON c.id = a.charge_id
WHERE a.amount < b.amount
