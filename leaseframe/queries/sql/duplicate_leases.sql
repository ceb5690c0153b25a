SELECT b.lease_id, b.primary_tenant_id AS tenant_id, b.lease_start, b.lease_end,
    min(a.lease_id) AS original_lease_id, count(DISTINCT b.unit_id) AS repeated_units
FROM lettings b
JOIN lettings a USING (unit_id, primary_tenant_id, lease_start)
WHERE a.lease_id < b.lease_id AND a.lease_end IS NOT DISTINCT FROM b.lease_end
GROUP BY ALL
