SELECT company_relation_id, count(DISTINCT unit_id) AS units, sum(allocated_area) AS area,
    sum(current_area) AS occupied_area, round(sum(allocated_area) - sum(current_area), 6) AS vacant_area,
    sum(current_area) / nullif(sum(allocated_area), 0) AS occupancy, sum(monthly_rent) AS monthly_rent,
    sum(monthly_other) AS monthly_other, sum(billed_monthly) AS billed_monthly,
    sum(billed_quarterly) AS billed_quarterly, sum(billed_annually) AS billed_annually
FROM roll_rows
WHERE kept
GROUP BY company_relation_id
