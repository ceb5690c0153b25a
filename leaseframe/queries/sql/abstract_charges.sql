WITH amounts AS (
    SELECT *, max(effective_date) FILTER (effective_date <= DATE '2025-07-01') OVER (PARTITION BY charge_id) AS latest,
        CASE frequency
            WHEN 'Weekly' THEN 52 WHEN 'Bi-weekly' THEN 26 WHEN 'Monthly' THEN 12 WHEN 'Quarterly' THEN 4
            WHEN 'Semi-annually' THEN 2 WHEN 'Annually' THEN 1
        END AS per_year
    FROM live_amounts
),
sized AS (SELECT id, coalesce(nullif(round_even(total_square_footage, 0), 0), 1) AS area FROM placed_units)
SELECT h.lease_id, h.unit_id, c.id AS charge_id, c.item_id, a.effective_date, a.amount, a.frequency,
    CASE
        WHEN a.effective_date = a.latest THEN 'Current'
        WHEN a.effective_date < a.latest THEN 'Historical'
        WHEN a.effective_date IS NOT NULL THEN 'Future'
    END AS charge_status,
    a.amount * coalesce(a.per_year, 1) / u.area AS annual_psf,
    a.amount * coalesce(a.per_year / 12, 1) / u.area AS monthly_psf
FROM in_force h
JOIN sized u ON u.id = h.unit_id
LEFT JOIN live_charges c ON c.lease_id = h.lease_id AND c.unit_id = h.unit_id
LEFT JOIN amounts a ON a.charge_id = c.id
WHERE h.month_to_month IS NOT NULL
