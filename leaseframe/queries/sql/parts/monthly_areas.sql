-- The total area of each unit with a property on the first of each month from 2023-01 through 2026-01.
SELECT u.id AS unit_id, u.property_id, d.day::DATE AS day, coalesce(m.sq_ft, u.total_square_footage) AS area
FROM placed_units u
JOIN generate_series(DATE '2023-01-01', DATE '2026-01-01', INTERVAL 1 MONTH) d(day) ON true
LEFT JOIN measurements m ON m.unit_id = u.id AND m.square_footage_type = 'Total' AND m.as_of_date <= d.day
QUALIFY row_number() OVER (PARTITION BY u.id, d.day ORDER BY m.as_of_date DESC, m.sq_ft DESC NULLS LAST) = 1
