WITH sizes AS (SELECT property_id, sum(total_square_footage) AS property_area FROM live_units GROUP BY property_id)
SELECT lease_id, unit_id, property_id, property_name, lease_name, tenant_name, lease_end,
    year(lease_end)::INT AS end_year,
    total_square_footage AS area, property_area,
    round_even(round(10000 * area / nullif(property_area, 0), 7), 0) / 100 AS pct_of_property
FROM lease_list_report
JOIN sizes USING (property_id)
WHERE lease_end BETWEEN DATE '2025-07-01' AND DATE '2030-06-30'
