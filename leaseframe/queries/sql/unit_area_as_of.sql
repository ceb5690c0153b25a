WITH latest AS (
    SELECT * FROM measurements WHERE as_of_date <= DATE '2025-07-01'
    QUALIFY row_number() OVER (PARTITION BY unit_id, square_footage_type ORDER BY as_of_date DESC,
        sq_ft DESC NULLS LAST) = 1
)
SELECT u.id AS unit_id, u.property_id, coalesce(t.sq_ft, u.total_square_footage) AS area, t.as_of_date AS measured_on,
    coalesce(r.sq_ft, u.total_square_footage) AS rentable_area, coalesce(s.sq_ft, u.total_square_footage) AS usable_area
FROM placed_units u
LEFT JOIN latest t ON t.unit_id = u.id AND t.square_footage_type = 'Total'
LEFT JOIN latest r ON r.unit_id = u.id AND r.square_footage_type = 'Rentable'
LEFT JOIN latest s ON s.unit_id = u.id AND s.square_footage_type = 'Usable'
