WITH unconverted AS (
    SELECT lease_id, unit_id, coalesce(sum(amount) FILTER (is_rent), 0) AS rent,
        coalesce(sum(amount) FILTER (is_other), 0) AS other
    FROM (SELECT DISTINCT charge_id, lease_id, unit_id, amount, is_rent, is_other FROM billed
        WHERE day = DATE '2025-07-01')
    GROUP BY lease_id, unit_id
)
SELECT lease_id, unit_id, rent, other, monthly_rent, monthly_other, annual_rent, annual_other
FROM charge_sums
JOIN unconverted USING (lease_id, unit_id)
WHERE day = DATE '2025-07-01'
