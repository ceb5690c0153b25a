WITH owned AS (
    SELECT * FROM live_properties WHERE company_relation_id = (
        SELECT company_relation_id FROM live_properties WHERE company_relation_id IS NOT NULL
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
    )
),
active AS (
    SELECT * FROM owned WHERE status = 'Active' AND entity_id = (
        SELECT entity_id FROM owned WHERE entity_id IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
    )
),
offered AS (SELECT name FROM active WHERE property_type IN ('Retail', 'Office')),
further AS (
    SELECT * FROM lease_filter_values WHERE list_name NOT LIKE 'name_with%'
    UNION SELECT * FROM unit_and_item_filter_values
    UNION SELECT u.property_id, list_name, l.name
    FROM (
        SELECT lease_id, unit_id, 'name_with_charge' AS list_name FROM live_charges
        UNION SELECT lease_id, unit_id, 'name_with_deposit' FROM live_deposits
    )
    JOIN live_units u ON u.id = unit_id
    JOIN live_leases l ON l.id = lease_id AND l.status = 'current'
),
entries(list_name, list_value) AS (
    SELECT 'entity', entity_id FROM owned
    UNION SELECT 'property_type', property_type FROM active
    UNION SELECT 'property', name FROM offered
    UNION SELECT list_name, list_value FROM further
    WHERE property_id IN (SELECT id FROM owned JOIN offered USING (name))
)
SELECT (SELECT any_value(company_relation_id) FROM owned) AS company_relation_id, *,
    if(
        list_name LIKE 'name_with%',
        row_number() OVER (PARTITION BY list_name ORDER BY list_value DESC NULLS FIRST),
        row_number() OVER (PARTITION BY list_name ORDER BY list_value NULLS LAST)
    ) AS position
FROM entries
