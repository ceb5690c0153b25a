WITH measured AS (
    SELECT id, first(m.sq_ft ORDER BY m.as_of_date DESC, m.sq_ft DESC NULLS LAST) AS measured_area
    FROM (SELECT id, unnest(square_footage_items) AS m FROM properties)
    WHERE m.deleted_at IS NULL AND m.square_footage_type = 'Total' AND m.as_of_date <= DATE '2025-07-01'
    GROUP BY id
)
SELECT p.id AS property_id, count(a.unit_id) AS units, m.measured_area, coalesce(sum(a.area), 0) AS unit_area,
    round(m.measured_area - unit_area, 2) AS difference, m.measured_area / nullif(unit_area, 0) AS load_factor
FROM live_properties p
LEFT JOIN measured m ON m.id = p.id
LEFT JOIN unit_area_as_of a ON a.property_id = p.id
GROUP BY p.id, m.measured_area
