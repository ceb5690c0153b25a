WITH held AS (
    SELECT unit_id, lease_id, primary_tenant_id, over_on, min(since) AS since
    FROM lettings
    WHERE since IS NOT NULL AND unit_id IN (SELECT id FROM live_units)
    GROUP BY unit_id, lease_id, primary_tenant_id, over_on
)
SELECT a.unit_id, a.lease_id AS lease_a, b.lease_id AS lease_b, greatest(a.since, b.since) AS overlap_start,
    nullif(least(a.over_on, b.over_on), 'infinity') AS overlap_end,
    coalesce(a.primary_tenant_id = b.primary_tenant_id, false) AS same_tenant
FROM held a
JOIN held b ON b.unit_id = a.unit_id AND b.lease_id > a.lease_id
WHERE greatest(a.since, b.since) < least(a.over_on, b.over_on)
