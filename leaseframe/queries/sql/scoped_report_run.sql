WITH company AS (
    SELECT company_relation_id FROM live_properties WHERE company_relation_id IS NOT NULL
    GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
),
offered AS (
    SELECT company_relation_id, name AS property_name FROM live_properties JOIN company USING (company_relation_id)
    WHERE status = 'Active' AND property_type IN ('Retail', 'Office')
),
selected AS (
    SELECT u.company_relation_id, u.property_id, a.unit_id, a.area,
        sum(a.area) OVER (PARTITION BY u.property_id) AS total
    FROM placed_units u
    JOIN unit_area_as_of a ON a.unit_id = u.id
    SEMI JOIN offered USING (company_relation_id, property_name)
    WHERE u.floorplan IS NULL OR u.floorplan IN ('Open', 'Corner', ' ')
),
held AS (
    SELECT DISTINCT h.lease_id, h.unit_id, coalesce(s.annual_rent, 0) AS annual_rent,
        coalesce(s.annual_other, 0) AS annual_other
    FROM lettings h
    LEFT JOIN roll_sums s ON s.lease_id = h.lease_id AND s.unit_id = h.unit_id AND s.day = DATE '2025-07-01'
    WHERE h.status = 'current' AND h.month_to_month IS NOT TRUE AND h.since <= DATE '2025-07-01'
)
SELECT company_relation_id, property_id, unit_id, lease_id, area, annual_rent, annual_other,
    if(total = 0, 0, 100 * area / total) AS pct_of_property
FROM selected
LEFT JOIN held USING (unit_id)
