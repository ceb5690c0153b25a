WITH ended AS (
    SELECT l.property_id, year(l.lease_end)::INT AS end_year,
        l.id IN (SELECT previous_lease_id FROM successions) AS renewed,
        l.month_to_month
            AND (l.lease_termination <= DATE '2025-06-30' OR l.actual_move_out < DATE '2025-06-30') IS NOT TRUE
            AS stays,
        (
            SELECT coalesce(sum(u.total_square_footage), 0) FROM live_units u
            WHERE u.id IN (SELECT unit_id FROM live_lease_units WHERE lease_id = l.id)
        ) AS area
    FROM live_leases l
    WHERE l.status <> 'canceled' AND l.lease_start IS NOT NULL AND l.primary_tenant_id IS NOT NULL
        AND l.lease_end BETWEEN DATE '2020-07-01' AND DATE '2025-06-30'
        AND l.id NOT IN (SELECT lease_id FROM duplicate_leases)
)
SELECT property_id, end_year, count(*) AS expired_leases, count(*) FILTER (renewed) AS renewed_leases,
    count(*) FILTER (stays AND NOT renewed) AS holdover_leases,
    sum(area) AS expired_area, sum(if(renewed, area, 0)) AS renewed_area,
    renewed_leases / expired_leases AS lease_retention, renewed_area / nullif(expired_area, 0) AS area_retention
FROM ended
GROUP BY property_id, end_year
