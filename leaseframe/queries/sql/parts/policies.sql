-- Insurance policies.
SELECT id AS lease_id, i.*
FROM (SELECT id, unnest(insurances) AS i FROM leases)
WHERE i.deleted_at IS NULL
