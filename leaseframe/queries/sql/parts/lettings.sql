-- The lease-unit rows of binding leases. A row is in force from `since` until the day before `over_on`.
SELECT lu.lease_id, lu.unit_id, l.status, l.month_to_month, l.lease_start, l.lease_end, l.primary_tenant_id,
    coalesce(lu.move_in, l.lease_start) AS since,
    greatest(
        coalesce(l.lease_end, 'infinity'),
        CASE WHEN l.month_to_month THEN coalesce(l.lease_termination, 'infinity') END
    ) AS over_on
FROM live_lease_units lu
JOIN live_leases l ON l.id = lu.lease_id
WHERE l.status <> 'canceled'
