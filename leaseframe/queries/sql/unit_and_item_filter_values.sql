SELECT property_id, 'floor_plan' AS list_name, coalesce(floorplan, ' ') AS list_value FROM placed_units
UNION
SELECT property_id, 'unit_class', unit_class FROM placed_units
UNION
SELECT property_id, 'area_type', m.square_footage_type FROM placed_units u LEFT JOIN measurements m ON m.unit_id = u.id
UNION
SELECT u.property_id, 'item', c.item_id
FROM placed_units u
JOIN live_charges c ON c.unit_id = u.id
WHERE coalesce(c.terminate_date, 'infinity') >= DATE '2025-07-01'
