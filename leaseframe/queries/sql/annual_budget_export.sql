SELECT b.property_id, b.lease_id, b.item_id, l.name AS lease_name, p.property_location_id AS location_id,
    t.tenant_id AS customer_id,
    coalesce(sum(cell) FILTER (month(day) = 1), 0)::DECIMAL(18, 2) AS month_1,
    coalesce(sum(cell) FILTER (month(day) = 2), 0)::DECIMAL(18, 2) AS month_2,
    coalesce(sum(cell) FILTER (month(day) = 3), 0)::DECIMAL(18, 2) AS month_3,
    coalesce(sum(cell) FILTER (month(day) = 4), 0)::DECIMAL(18, 2) AS month_4,
    coalesce(sum(cell) FILTER (month(day) = 5), 0)::DECIMAL(18, 2) AS month_5,
    coalesce(sum(cell) FILTER (month(day) = 6), 0)::DECIMAL(18, 2) AS month_6,
    coalesce(sum(cell) FILTER (month(day) = 7), 0)::DECIMAL(18, 2) AS month_7,
    coalesce(sum(cell) FILTER (month(day) = 8), 0)::DECIMAL(18, 2) AS month_8,
    coalesce(sum(cell) FILTER (month(day) = 9), 0)::DECIMAL(18, 2) AS month_9,
    coalesce(sum(cell) FILTER (month(day) = 10), 0)::DECIMAL(18, 2) AS month_10,
    coalesce(sum(cell) FILTER (month(day) = 11), 0)::DECIMAL(18, 2) AS month_11,
    coalesce(sum(cell) FILTER (month(day) = 12), 0)::DECIMAL(18, 2) AS month_12
FROM budget_cells b
JOIN properties p ON p.id = b.property_id
JOIN leases l ON l.id = b.lease_id
JOIN tenants t ON t.id = l.primary_tenant_id
GROUP BY ALL
