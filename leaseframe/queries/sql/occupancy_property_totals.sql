SELECT p.company_relation_id, p.name AS property_name, sum(r.occupied_area) AS occupied_area,
    sum(r.vacant_area) AS vacant_area, round_even(round(10 * sum(r.occupied_pct), 8), 0) / 10 AS occupied_pct,
    round_even(round(10 * sum(r.vacant_pct), 8), 0) / 10 AS vacant_pct, sum(r.rent) AS rent
FROM occupied_area_report r
JOIN live_properties p ON p.id = r.property_id
GROUP BY p.company_relation_id, p.name
