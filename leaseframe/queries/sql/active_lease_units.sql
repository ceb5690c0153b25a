SELECT lease_id, unit_id, min(since) AS held_since, bool_or(over_on > DATE '2025-07-01') AS in_force,
    bool_or(status = 'current') AS in_force_ignoring_end
FROM lettings
WHERE unit_id IS NOT NULL AND since <= DATE '2025-07-01' AND (over_on > DATE '2025-07-01' OR status = 'current')
GROUP BY lease_id, unit_id
