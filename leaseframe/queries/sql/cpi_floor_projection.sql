WITH RECURSIVE terms AS (
    SELECT c.id AS charge_id, c.k.next_adjustment_date AS first_date,
        1 + c.k.floor_percent::VARCHAR::DECIMAL(12, 6) * 0.01 AS factor,
        least(l.lease_end, c.terminate_date, DATE '2035-12-31') AS last_date
    FROM (SELECT *, unnest(cpi_controls) AS k FROM live_charges) c
    JOIN live_leases l ON l.id = c.lease_id AND l.status = 'current'
    WHERE c.k.deleted_at IS NULL AND c.k.floor_percent IS NOT NULL AND c.k.next_adjustment_date > DATE '2025-07-01'
    QUALIFY row_number() OVER (PARTITION BY c.id ORDER BY first_date, factor DESC) = 1
),
compounded(charge_id, step, amount) AS (
    SELECT charge_id, 0, first(amount ORDER BY effective_date DESC, amount DESC)::VARCHAR::DECIMAL(18, 2)
    FROM live_amounts
    WHERE amount IS NOT NULL AND frequency <> 'One Time' AND effective_date <= DATE '2025-07-01'
    GROUP BY charge_id
    UNION ALL
    SELECT charge_id, step + 1, round(amount::DECIMAL(22, 2) * factor, 2)::DECIMAL(18, 2)
    FROM compounded
    JOIN terms USING (charge_id)
    WHERE first_date + to_years(step) <= last_date
)
SELECT charge_id, step, (first_date + to_years(step - 1))::DATE AS adjustment_date, amount
FROM compounded
JOIN terms USING (charge_id)
WHERE step > 0
