SELECT lu.lease_id, lu.unit_id, l.name AS lease_name, l.property_name, u.name AS unit_name,
    u.utility.name AS utility_name, u.utility.description AS utility_description
FROM live_lease_units lu
JOIN placed_leases l ON l.id = lu.lease_id AND l.month_to_month IS NOT NULL
JOIN (SELECT id, name, unnest(utilities) AS utility FROM live_units) u ON u.id = lu.unit_id
WHERE u.utility.deleted_at IS NULL
