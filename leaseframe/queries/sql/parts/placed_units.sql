-- Units with a property.
SELECT u.*, p.name AS property_name, p.company_relation_id
FROM live_units u
JOIN live_properties p ON p.id = u.property_id
