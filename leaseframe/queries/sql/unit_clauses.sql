SELECT o.id AS clause_id, o.lease_id, o.property_id, u.name AS unit_name, o.lease_category, o.notification_date,
    o.expiration_date, o.description, o.note
FROM lease_options o
JOIN placed_units u ON u.id = o.unit_id
WHERE o.deleted_at IS NULL
