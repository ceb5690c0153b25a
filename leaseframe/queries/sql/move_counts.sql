WITH moves AS (
    SELECT 'in' AS direction, lease_id, move_in AS day FROM move_in_report
    UNION ALL
    SELECT 'out', lease_id, greatest(actual_move_out, intended_move_out) FROM move_out_report
)
SELECT l.company_relation_id, m.direction, count(DISTINCT l.name) AS lease_names,
    count(*) FILTER (year(m.day) = 2025) AS moves_in_year
FROM moves m
JOIN placed_leases l ON l.id = m.lease_id
GROUP BY l.company_relation_id, m.direction
