WITH sized AS (SELECT *, sum(area) OVER (PARTITION BY property_id) AS total FROM unit_area_as_of)
SELECT property_id, unit_id, lease_id, count(lease_id) OVER same_unit AS leases, area,
    area / count(*) OVER same_unit AS allocated_area, if(total = 0, 0, 100 * area / total) AS pct_of_property,
    pct_of_property / count(*) OVER same_unit AS allocated_pct
FROM sized
LEFT JOIN (SELECT DISTINCT lease_id, unit_id FROM in_force) USING (unit_id)
WINDOW same_unit AS (PARTITION BY unit_id)
