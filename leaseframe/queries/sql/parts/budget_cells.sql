-- The budget per property, lease, item and month. Whole millionths of a dollar keep the rounding exact.
WITH winners AS (
    SELECT u.property_id, c.lease_id, c.item_id, d.day::DATE AS day, round(a.amount * 1e6)::HUGEINT AS millionths,
        CASE
            WHEN a.frequency = 'Annually' THEN [1, 12]
            WHEN month(d.day) = 2 THEN [1, 1]
            WHEN last_day(l.lease_end) = last_day(d.day) THEN [day(l.lease_end), day(last_day(d.day))]
            WHEN last_day(c.terminate_date) = last_day(d.day) THEN [day(c.terminate_date), day(last_day(d.day))]
            ELSE [1, 1]
        END AS part
    FROM live_charges c
    JOIN placed_units u ON u.id = c.unit_id
    JOIN live_leases l ON l.id = c.lease_id AND l.status IS NOT NULL AND l.month_to_month IS NOT NULL
    JOIN live_tenants t ON t.id = l.primary_tenant_id
    JOIN live_amounts a ON a.charge_id = c.id AND a.effective_date <= coalesce(l.lease_end, 'infinity')
    JOIN generate_series(DATE '2026-01-01', DATE '2026-12-01', INTERVAL 1 MONTH) d(day)
        ON d.day::DATE BETWEEN a.effective_date AND coalesce(c.terminate_date, 'infinity')
    WHERE c.item_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY c.lease_id, c.item_id, d.day
        ORDER BY a.effective_date DESC, a.amount DESC NULLS LAST, c.id, a.frequency NULLS LAST
    ) = 1
)
SELECT property_id, lease_id, item_id, day,
    (sign(millionths) * ((abs(millionths) * part[1] // part[2] + 5000) // 10000))::DECIMAL(18, 0) * 0.01 AS cell
FROM winners
