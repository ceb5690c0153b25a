SELECT id AS unit_id, m.square_footage_type, m.sq_ft, m.as_of_date
FROM (SELECT id, unnest(square_footage_items) AS m FROM units)
WHERE m.deleted_at IS NULL
