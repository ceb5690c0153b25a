WITH held AS (
    SELECT a.property_id, a.unit_id, a.area, h.lease_id, l.tenant_name IS NOT NULL AS occupied
    FROM unit_area_as_of a
    JOIN live_units u ON u.id = a.unit_id AND u.status = 'active'
    LEFT JOIN in_term_lease_units h ON h.unit_id = a.unit_id
    LEFT JOIN placed_leases l ON l.id = h.lease_id
),
space AS (
    SELECT property_id, count(DISTINCT unit_id) AS units, count(*) FILTER (occupied) AS occupied_units,
        count(*) FILTER (NOT occupied) AS vacant_units, coalesce(sum(area) FILTER (occupied), 0) AS occupied_area,
        coalesce(sum(area) FILTER (NOT occupied), 0) AS vacant_area, coalesce(sum(area), 0) AS total_area
    FROM (SELECT DISTINCT property_id, unit_id, area, occupied FROM held)
    GROUP BY property_id
),
money AS (
    SELECT property_id, sum(amount) AS billed_total,
        coalesce(sum(amount) FILTER (frequency = 'Weekly'), 0) AS billed_weekly,
        coalesce(sum(amount) FILTER (frequency = 'Monthly'), 0) AS billed_monthly,
        coalesce(sum(amount) FILTER (frequency = 'Quarterly'), 0) AS billed_quarterly,
        coalesce(sum(amount) FILTER (frequency = 'Annually'), 0) AS billed_annually
    FROM held
    LEFT JOIN (SELECT DISTINCT * EXCLUDE (charge_id) FROM current_charges) USING (lease_id, unit_id)
    GROUP BY property_id
)
SELECT s.*, s.occupied_units / s.units AS unit_occupancy, s.occupied_area / nullif(s.total_area, 0) AS area_occupancy,
    m.* EXCLUDE (property_id)
FROM space s
JOIN money m USING (property_id)
