SELECT p.company_relation_id, r.property_name, r.end_year, count(*) AS report_rows, sum(r.area) AS area,
    round_even(round(10000 * sum(r.area) / nullif(first(r.property_area ORDER BY r.property_id), 0), 7), 0) / 100
        AS pct_of_property
FROM lease_expiration_report r
JOIN live_properties p ON p.id = r.property_id
GROUP BY p.company_relation_id, r.property_name, r.end_year
