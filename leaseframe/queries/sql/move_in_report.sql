WITH before AS (
    SELECT h.unit_id, h.lease_end, count(*) OVER same_unit > count(h.lease_end) OVER same_unit AS held
    FROM lettings h
    SEMI JOIN move_rows USING (lease_id, unit_id)
    WHERE h.since <= DATE '2025-01-01' AND h.over_on > DATE '2025-01-01'
    WINDOW same_unit AS (PARTITION BY h.unit_id)
    QUALIFY h.lease_end = max(h.lease_end) OVER same_unit
),
arrivals AS (
    SELECT m.lease_id, m.unit_id, m.tenant_name, m.move_in, b.lease_end AS previous_end, b.held IS TRUE AS held,
        if(b.held, 0, greatest(m.move_in - coalesce(b.lease_end, DATE '2025-01-01'), 0)) AS days
    FROM move_rows m
    LEFT JOIN before b USING (unit_id)
    WHERE m.is_active AND year(m.move_in) = 2025
)
SELECT lease_id, unit_id, tenant_name, move_in, previous_end,
    if(held OR previous_end > DATE '2025-01-01', 'OCCUPIED', 'VACANT') AS unit_status,
    if(NOT held AND move_in = previous_end, NULL, round(days / 30.44))::INT AS vacancy_months,
    round(days / 365.28, 2)::DECIMAL(10, 2) AS vacancy_years
FROM arrivals
