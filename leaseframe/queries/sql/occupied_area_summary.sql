SELECT r.property_id, r.unit_name, r.unit_class, count(DISTINCT r.unit_id) AS units, sum(r.allocated_area) AS area,
    sum(if(l.status = 'current', r.allocated_area, 0)) AS current_area, sum(r.rent) AS rent, sum(r.other) AS other
FROM occupied_area_report r
LEFT JOIN live_leases l ON l.id = r.lease_id
GROUP BY r.property_id, r.unit_name, r.unit_class
