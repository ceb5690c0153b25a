SELECT r.property_id, r.property_name, r.unit_id, r.unit_name, r.lease_id, r.tenant_name, r.occupancy, r.area,
    r.allocated_area, r.allocated_pct, r.monthly_rent, r.monthly_other, r.annual_rent, r.annual_other,
    if(r.area = 0, 0, r.annual_rent / r.area) AS rent_psf, f.has_deposit,
    CASE WHEN h.unit_name = r.unit_name THEN h.held END AS deposit_held
FROM roll_rows r
LEFT JOIN deposit_flags f ON f.lease_id = r.lease_id
LEFT JOIN deposit_held h ON h.lease_id = r.lease_id
WHERE r.kept
