-- Units and their leases in force on the reporting date, with everything that the rolls show about them.
SELECT a.*, u.company_relation_id, u.property_name, u.name AS unit_name, u.unit_class, u.city,
    coalesce(u.floorplan, ' ') AS floor_plan, f.kept, l.lease_end, t.id AS tenant_id, t.name AS tenant_name,
    if(l.created_at IS NULL, 'VACANT', 'OCCUPIED') AS occupancy,
    if(l.status = 'current', a.allocated_area, 0) AS current_area,
    if(a.lease_id IS NULL, NULL, 0) AS nothing,
    coalesce(s.monthly_rent, nothing) AS monthly_rent,
    coalesce(s.monthly_other, nothing) AS monthly_other,
    coalesce(s.annual_rent, nothing) AS annual_rent,
    coalesce(s.annual_other, nothing) AS annual_other,
    coalesce(s.billed_monthly, nothing) AS billed_monthly,
    coalesce(s.billed_quarterly, nothing) AS billed_quarterly,
    coalesce(s.billed_annually, nothing) AS billed_annually
FROM allocated_area a
JOIN placed_units u ON u.id = a.unit_id
JOIN unit_status_filter f ON f.unit_id = a.unit_id
LEFT JOIN live_leases l ON l.id = a.lease_id
LEFT JOIN live_tenants t ON t.id = l.primary_tenant_id
LEFT JOIN roll_sums s ON s.lease_id = a.lease_id AND s.unit_id = a.unit_id AND s.day = DATE '2025-07-01'
