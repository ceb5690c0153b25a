WITH kinds AS (SELECT lease_id, count(DISTINCT refundable IS TRUE) AS kinds FROM live_deposits GROUP BY lease_id),
measured AS (
    SELECT *, occupancy = 'OCCUPIED' AS occupied,
        if(count(area) OVER (PARTITION BY property_id) = 0, 0, allocated_pct) AS pct
    FROM roll_rows
)
SELECT r.property_id, r.unit_id, r.unit_name, r.unit_class, r.lease_id, r.tenant_name, r.occupancy, r.area,
    r.allocated_area, if(r.occupied, r.allocated_area, NULL) AS occupied_area,
    if(r.occupied, NULL, r.allocated_area) AS vacant_area, if(r.occupied, r.pct, 0) AS occupied_pct,
    if(r.occupied, 0, r.pct) AS vacant_pct, n.rent * coalesce(k.kinds, 1) AS rent,
        n.other * coalesce(k.kinds, 1) AS other,
    if(r.area = 0, 0, n.rent * coalesce(k.kinds, 1) * 12 / r.area) AS rent_psf
FROM measured r
LEFT JOIN normalized_rent n ON n.lease_id = r.lease_id AND n.unit_id = r.unit_id
LEFT JOIN kinds k ON k.lease_id = r.lease_id
WHERE r.kept
