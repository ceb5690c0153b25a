WITH postings(lease_id, account, amount) AS (
    SELECT i.lease_id, if(k.is_rent, 'rent', 'other'), amount
    FROM invoice_lines i
    JOIN live_leases l ON l.id = i.lease_id
    LEFT JOIN item_kinds k USING (property_id, item_id)
    WHERE year(due_date) = 2024
    UNION ALL SELECT lease_id, 'sales', rent_due FROM percentage_rent_due WHERE year(period_start) = 2024
    UNION ALL SELECT lease_id, 'fees', fee FROM late_fee_assessment WHERE year(fee_date) = 2024
    UNION ALL SELECT lease_id, 'recovery', balance FROM recovery_reconciliation
    UNION ALL SELECT lease_id, 'cash', amount FROM (SELECT DISTINCT * FROM rent_payments)
    WHERE deleted_at IS NULL AND year(paid_date) = 2024
),
buildings AS (
    SELECT id, company_relation_id,
        (SELECT sum(total_square_footage) FROM live_units WHERE property_id = p.id) AS area,
        (
            SELECT round(coalesce(sum(amount), 0), 2) FROM operating_expenses
            WHERE property_id = p.id AND expense_year = 2024 AND deleted_at IS NULL
        ) AS expenses
    FROM live_properties p
)
SELECT p.id AS property_id, p.company_relation_id,
    round(coalesce(sum(amount) FILTER (account = 'rent'), 0), 2) AS base_rent,
    round(coalesce(sum(amount) FILTER (account = 'other'), 0), 2) AS other_charges,
    round(coalesce(sum(amount) FILTER (account = 'sales'), 0), 2) AS percentage_rent,
    round(coalesce(sum(amount) FILTER (account = 'fees'), 0), 2) AS late_fees,
    coalesce(sum(amount) FILTER (account = 'recovery'), 0) AS recovery_balance,
    expenses,
    round(coalesce(sum(amount) FILTER (account = 'cash'), 0), 2) AS collected,
    base_rent + other_charges + percentage_rent + late_fees + recovery_balance - expenses AS net_operating_income,
    if(area > 0, net_operating_income / area, NULL) AS income_psf
FROM buildings p
LEFT JOIN live_leases l ON l.property_id = p.id
LEFT JOIN postings ON postings.lease_id = l.id
GROUP BY p.id, p.company_relation_id, expenses, area
