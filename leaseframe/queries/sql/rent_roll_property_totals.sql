SELECT p.company_relation_id, r.property_name,
    count(DISTINCT r.tenant_name) FILTER (r.occupancy = 'OCCUPIED') AS tenants,
    count(DISTINCT r.unit_name) AS unit_names, count(*) FILTER (r.occupancy = 'VACANT') AS vacancies,
    sum(r.monthly_rent) AS monthly_rent, sum(r.monthly_other) AS monthly_other, sum(r.annual_rent) AS annual_rent,
    sum(r.annual_other) AS annual_other, sum(r.allocated_area) AS allocated_area, sum(r.allocated_pct) AS allocated_pct,
    sum(r.rent_psf * r.area) / nullif(sum(r.area), 0) AS rent_psf
FROM summarized_rent_roll_report r
JOIN live_properties p ON p.id = r.property_id
GROUP BY p.company_relation_id, r.property_name
