SELECT DISTINCT company_relation_id, entity_id, 'property' AS list_name, name AS list_value, NULL::DOUBLE AS total_area
FROM live_properties
UNION
SELECT company_relation_id, entity_id, 'property_type', property_type, NULL FROM live_properties WHERE status = 'Active'
UNION
SELECT company_relation_id, entity_id, 'active_property', name,
    max((SELECT sum(total_square_footage) FROM live_units u WHERE u.property_id = p.id))
FROM live_properties p
WHERE status = 'Active'
GROUP BY company_relation_id, entity_id, name
