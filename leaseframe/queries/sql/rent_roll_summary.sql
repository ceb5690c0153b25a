SELECT property_id, unit_name, floor_plan, count(DISTINCT unit_id) AS units, sum(allocated_area) AS area,
    sum(current_area) AS occupied_area, sum(monthly_rent) AS monthly_rent, sum(monthly_other) AS monthly_other,
    sum(billed_monthly) AS billed_monthly, sum(billed_quarterly) AS billed_quarterly,
    sum(billed_annually) AS billed_annually
FROM roll_rows
GROUP BY property_id, unit_name, floor_plan
