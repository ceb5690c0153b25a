WITH RECURSIVE links AS (
    SELECT lease_id, first(previous_lease_id ORDER BY previous_end DESC, previous_lease_id) AS previous_lease_id
    FROM successions
    GROUP BY lease_id
),
chains AS (
    SELECT id AS lease_id, NULL::BIGINT AS previous_lease_id, id AS root_lease_id, 0 AS renewals,
        lease_start AS tenancy_start
    FROM live_leases
    WHERE lease_start IS NOT NULL AND primary_tenant_id IS NOT NULL AND status <> 'canceled'
        AND id NOT IN (SELECT lease_id FROM links)
    UNION ALL
    SELECT k.lease_id, k.previous_lease_id, c.root_lease_id, c.renewals + 1, c.tenancy_start
    FROM chains c
    JOIN links k ON k.previous_lease_id = c.lease_id
)
SELECT * FROM chains
