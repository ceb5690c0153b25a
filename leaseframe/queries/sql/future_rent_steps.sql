SELECT c.lease_id, c.unit_id, a.effective_date AS step_date, a.amount AS step_amount,
    count(*) OVER (PARTITION BY c.lease_id, c.unit_id) AS steps
FROM live_charges c
JOIN placed_units u ON u.id = c.unit_id
JOIN item_kinds k ON k.property_id = u.property_id AND k.item_id = c.item_id AND k.is_rent
JOIN live_amounts a ON a.charge_id = c.id
WHERE c.lease_id IS NOT NULL AND coalesce(c.terminate_date, 'infinity') > DATE '2025-07-01'
    AND a.effective_date > DATE '2025-07-01' AND a.frequency <> 'One Time'
GROUP BY c.lease_id, c.unit_id, a.effective_date, a.amount
