WITH located AS (SELECT u.id FROM units u JOIN properties p ON p.id = u.property_id),
fees AS (
    SELECT id AS lease_id, f FROM (SELECT id, unnest(late_charges) AS f FROM leases)
    WHERE coalesce(f.deleted_at, 'infinity') >= TIMESTAMP '2025-07-01'
),
fee_steps AS (SELECT lease_id, unnest(f.steps) AS s FROM fees)
SELECT l.id AS lease_id,
    array(
        SELECT DISTINCT order_entry_item_id FROM lease_recurring_charges c
        WHERE c.lease_id = l.id AND order_entry_item_id IS NOT NULL
            AND coalesce(least(c.deleted_at::DATE, c.terminate_date), 'infinity') >= DATE '2025-07-01'
        ORDER BY 1
    ) AS item_ids,
    array(SELECT DISTINCT f.id FROM fees WHERE lease_id = l.id AND f.id IS NOT NULL ORDER BY 1) AS policy_ids,
    array(
        SELECT DISTINCT s.id FROM fee_steps
        WHERE lease_id = l.id AND s.id IS NOT NULL AND coalesce(s.deleted_at, 'infinity') >= TIMESTAMP '2025-07-01'
        ORDER BY 1
    ) AS step_ids,
    array(
        SELECT o.id FROM lease_options o JOIN located u ON u.id = o.unit_id
        WHERE o.lease_id = l.id AND coalesce(o.deleted_at, 'infinity') >= TIMESTAMP '2025-07-01'
        ORDER BY 1
    ) AS clause_ids
FROM live_leases l
WHERE l.month_to_month IS NOT NULL AND l.status <> 'canceled'
    AND (
        coalesce(l.lease_end, 'infinity') > DATE '2025-07-01'
        OR (l.month_to_month AND coalesce(l.lease_termination, 'infinity') > DATE '2025-07-01')
    )
    AND EXISTS (
        FROM lease_units lu JOIN located u ON u.id = lu.unit_id
        WHERE lu.lease_id = l.id AND coalesce(lu.move_in, l.lease_start) <= DATE '2025-07-01'
    )
