SELECT u.id AS unit_id, u.name AS unit_name, f.unit_location_id AS feed_location_id, f.status AS feed_status,
    coalesce(f.status = 'active', false) AS kept
FROM placed_units u
LEFT JOIN unit_status_feed f ON f.name = u.name AND f.company_relation_id = u.company_relation_id
QUALIFY row_number() OVER (PARTITION BY u.id ORDER BY f.unit_location_id NULLS LAST, f.status NULLS LAST) = 1
