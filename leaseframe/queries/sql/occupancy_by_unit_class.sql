SELECT company_relation_id, grouping(unit_class) = 1 AS is_total, unit_class, count(DISTINCT unit_id) AS units,
    sum(r.allocated_area) AS area, sum(r.current_area) AS current_area,
    round(sum(r.allocated_area) - sum(r.current_area), 6) AS vacant_area,
    sum(r.current_area) / nullif(sum(r.allocated_area), 0) AS occupancy
FROM roll_rows r
WHERE kept
GROUP BY company_relation_id, ROLLUP (unit_class)
