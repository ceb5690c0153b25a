WITH RECURSIVE held AS (SELECT DISTINCT lease_id, unit_id FROM lettings WHERE unit_id IN (SELECT id FROM live_units)),
reachable(unit_id, other) AS (
    SELECT id, id FROM live_units
    UNION
    SELECT r.unit_id, b.unit_id FROM reachable r JOIN held a ON a.unit_id = r.other
    JOIN held b ON b.lease_id = a.lease_id
)
SELECT r.unit_id, min(r.other) AS group_id, count(DISTINCT r.other) AS group_units,
    count(DISTINCT h.lease_id) AS group_leases
FROM reachable r
LEFT JOIN held h ON h.unit_id = r.other
GROUP BY r.unit_id
