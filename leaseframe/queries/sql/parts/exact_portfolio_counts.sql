-- The true values of the approximate portfolio counts.
SELECT y.year::INT AS year, grouping(u.company_relation_id) = 1 AS all_companies, u.company_relation_id,
    count(*) AS lease_unit_rows, count(DISTINCT h.primary_tenant_id) AS tenants, count(DISTINCT h.unit_id) AS units
FROM lettings h
JOIN placed_units u ON u.id = h.unit_id
JOIN range(2015, 2026) y(year) ON y.year BETWEEN year(h.lease_start) AND coalesce(year(h.lease_end), 9999)
GROUP BY y.year, ROLLUP (u.company_relation_id)
