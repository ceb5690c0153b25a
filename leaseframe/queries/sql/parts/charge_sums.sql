-- Rent and other charges per day, lease and unit.
SELECT day, lease_id, unit_id,
    coalesce(sum(amount * per_month) FILTER (is_rent), 0) AS monthly_rent,
    coalesce(sum(amount * per_month) FILTER (is_other), 0) AS monthly_other,
    coalesce(sum(amount * per_year) FILTER (is_rent), 0) AS annual_rent,
    coalesce(sum(amount * per_year) FILTER (is_other), 0) AS annual_other,
    sum(amount * (is_rent::INT + is_other::INT)) FILTER (frequency = 'Monthly') AS billed_monthly,
    sum(amount * (is_rent::INT + is_other::INT)) FILTER (frequency = 'Quarterly') AS billed_quarterly,
    sum(amount * (is_rent::INT + is_other::INT)) FILTER (frequency = 'Annually') AS billed_annually
FROM billed
WHERE lease_id IS NOT NULL AND (is_rent OR is_other)
GROUP BY ALL
