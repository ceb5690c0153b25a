SELECT DISTINCT lu.lease_id, lu.unit_id, l.status, l.move_in, l.lease_end
FROM live_lease_units lu
JOIN placed_leases l ON l.id = lu.lease_id
WHERE lu.unit_id IS NOT NULL AND l.status IS NOT NULL AND (
    (l.lease_start <= DATE '2025-07-01' AND coalesce(l.lease_end, 'infinity') > DATE '2025-07-01')
    OR (l.month_to_month AND l.status = 'current')
)
