-- Each lease with every lease that it renews.
SELECT DISTINCT b.lease_id, a.lease_id AS previous_lease_id, a.lease_end AS previous_end
FROM lettings a
JOIN lettings b USING (unit_id, primary_tenant_id)
WHERE a.lease_start < b.lease_start AND b.lease_start - a.lease_end BETWEEN 0 AND 31
