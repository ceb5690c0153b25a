WITH held AS (SELECT DISTINCT lease_id, unit_id FROM in_force WHERE lease_id IN (SELECT id FROM placed_leases)),
shares AS (
    SELECT *, area / count(*) OVER (PARTITION BY unit_id) AS share FROM unit_area_as_of LEFT JOIN held USING (unit_id)
),
steps AS (
    SELECT *, max(steps) OVER (PARTITION BY unit_id) AS most FROM future_rent_steps SEMI JOIN held USING (lease_id)
)
SELECT a.property_id, a.unit_id, a.lease_id, l.tenant_name, if(l.created_at IS NULL, 'VACANT', 'OCCUPIED') AS occupancy,
    a.area, n.rent, n.other, if(a.area = 0, 0, n.rent * 12 / a.area) AS rent_psf, s.step_date, s.step_amount,
    coalesce(s.most, 1) AS step_count, n.rent / step_count AS rent_fix, a.share / step_count AS area_fix
FROM shares a
LEFT JOIN placed_leases l ON l.id = a.lease_id
LEFT JOIN normalized_rent n ON n.lease_id = a.lease_id AND n.unit_id = a.unit_id
LEFT JOIN steps s ON s.lease_id = a.lease_id AND s.unit_id = a.unit_id
