SELECT l.id AS lease_id, lease_start, lease_end,
    coalesce(sum(b.amount), 0)::DOUBLE AS total_rent,
    coalesce(sum(b.amount) FILTER (b.day < DATE '2025-07-01'), 0)::DOUBLE AS billed,
    total_rent * 365.25 / (lease_end - lease_start + 1) AS annual_average,
    total_rent * (DATE '2025-07-01' - lease_start) / (lease_end - lease_start + 1) AS recognized,
    recognized - billed AS deferred_rent
FROM live_leases l
JOIN live_charges c ON c.lease_id = l.id
JOIN placed_units u ON u.id = c.unit_id
JOIN item_kinds k ON k.property_id = u.property_id AND k.item_id = c.item_id AND k.is_rent
SEMI JOIN live_amounts a
    ON a.charge_id = c.id AND a.amount IS NOT NULL AND a.frequency IS NOT NULL AND a.effective_date IS NOT NULL
LEFT JOIN bills b ON b.charge_id = c.id AND b.day BETWEEN lease_start AND lease_end
WHERE l.status <> 'canceled' AND DATE '2025-07-01' BETWEEN lease_start AND lease_end
    AND (lease_termination < DATE '2025-07-01' OR actual_move_out < DATE '2025-07-01') IS NOT TRUE
GROUP BY l.id, lease_start, lease_end
