WITH steps AS (
    SELECT *, count(*) OVER (PARTITION BY charge_id) AS steps
    FROM (
        SELECT DISTINCT c.lease_id, c.unit_id, c.item_id, a.*
        FROM current_charges c
        JOIN live_amounts a ON a.charge_id = c.charge_id
        WHERE a.effective_date > DATE '2025-07-01' AND a.frequency <> 'One Time'
    )
),
lines AS (SELECT DISTINCT * EXCLUDE (charge_id) FROM current_charges WHERE item_id IS NOT NULL)
SELECT a.property_id, a.unit_id, h.lease_id, coalesce(l.tenant_name, 'Vacant') AS tenant_name, a.area, c.item_id,
    c.amount, c.frequency, c.effective_date, s.effective_date AS next_date, s.amount AS next_amount,
    if(a.area = 0, 0, c.amount / a.area) AS amount_psf, c.amount / coalesce(s.steps, 1) AS amount_fix,
    c.amount * CASE c.frequency WHEN 'Monthly' THEN 12 WHEN 'Quarterly' THEN 4 WHEN 'Annually' THEN 1 END
        AS annual_amount,
    d.invoice_number
FROM unit_area_as_of a
JOIN live_units u ON u.id = a.unit_id AND u.status = 'active'
LEFT JOIN in_term_lease_units h ON h.unit_id = a.unit_id
LEFT JOIN placed_leases l ON l.id = h.lease_id
LEFT JOIN lines c ON c.lease_id = h.lease_id AND c.unit_id = h.unit_id
LEFT JOIN steps s ON s.lease_id = c.lease_id AND s.unit_id = c.unit_id AND s.item_id = c.item_id
LEFT JOIN live_deposits d ON d.unit_id = a.unit_id AND d.invoice_number IS NOT NULL
