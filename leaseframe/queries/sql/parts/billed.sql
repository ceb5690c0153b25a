-- What each charge bills on New Year's Day and on the reporting date, with its kind and its frequency's factors.
WITH eligible AS (
    SELECT DISTINCT d.day, c.id AS charge_id, c.lease_id, c.unit_id, c.item_id, u.property_id,
        a.amount, a.frequency, a.effective_date
    FROM live_charges c
    JOIN placed_units u ON u.id = c.unit_id
    JOIN live_amounts a ON a.charge_id = c.id
    JOIN (VALUES (DATE '2025-01-01'), (DATE '2025-07-01')) d(day)
        ON d.day BETWEEN a.effective_date AND coalesce(c.terminate_date, 'infinity')
    WHERE a.frequency IS NOT NULL AND (a.frequency <> 'One Time' OR d.day - a.effective_date BETWEEN 1 AND 30)
)
SELECT e.*, k.is_rent, k.is_other,
    CASE e.frequency
        WHEN 'Weekly' THEN 52 WHEN 'Bi-weekly' THEN 26 WHEN 'Monthly' THEN 12 WHEN 'Quarterly' THEN 4
        WHEN 'Semi-annually' THEN 2 WHEN 'Annually' THEN 1 WHEN 'One Time' THEN 1 ELSE 0
    END AS per_year,
    if(e.frequency = 'One Time', 1, per_year / 12) AS per_month
FROM eligible e
LEFT JOIN item_kinds k USING (property_id, item_id)
WHERE NOT EXISTS (
    FROM eligible later WHERE later.day = e.day AND later.charge_id = e.charge_id
        AND later.effective_date > e.effective_date
)
