SELECT m.lease_id, m.unit_id, m.property_id, m.lease_name, m.status, m.tenant_name, m.unit_name, a.area,
    m.actual_move_out, m.intended_move_out, m.lease_end, m.reason_for_termination
FROM (SELECT *, [actual_move_out, intended_move_out, lease_end] AS exits FROM move_rows) m
JOIN monthly_areas a ON a.unit_id = m.unit_id AND a.day = DATE '2026-01-01'
WHERE m.is_active AND year(list_min(m.exits)) <= 2025 AND year(list_max(m.exits)) >= 2025
