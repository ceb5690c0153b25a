WITH spent AS (
    SELECT property_id, category, expense_year, round(coalesce(sum(amount), 0), 2) AS total
    FROM operating_expenses WHERE deleted_at IS NULL GROUP BY ALL
),
covered AS (
    SELECT lease_id, unit_id, count(DISTINCT day) AS days
    FROM lettings
    JOIN live_leases l ON l.id = lease_id
    JOIN (SELECT DATE '2024-01-01' + range::INT AS day FROM range(366))
        ON day BETWEEN since AND least(over_on, l.lease_termination)
    GROUP BY ALL
),
firsts AS (
    SELECT DISTINCT ON (lease_id, unit_id, item_id) lease_id, unit_id, item_id,
        if(recovery_control.deleted_at IS NULL, recovery_control, NULL) AS control
    FROM live_charges ORDER BY id
),
shares AS (
    SELECT id AS unit_id, property_id,
        total_square_footage / nullif(sum(total_square_footage) OVER (PARTITION BY property_id), 0) AS fraction
    FROM placed_units
)
SELECT c.lease_id, c.item_id,
    sum(
        greatest(e.total - coalesce(control.calculation_control_base_amount, b.total, 0), 0)
        * coalesce(
            list_max([x.manual_percent FOR x IN control.expense_categories IF x.deleted_at IS NULL]) / 100, fraction, 0
        )
        * days / 366
    ) AS owed,
    coalesce(any_value(i.total), 0) AS billed,
    owed - billed AS balance
FROM firsts c
JOIN covered USING (lease_id, unit_id)
JOIN shares u USING (unit_id)
JOIN spent e ON e.property_id = u.property_id AND e.category = c.item_id AND e.expense_year = 2024
LEFT JOIN spent b ON b.property_id = u.property_id AND b.category = c.item_id
    AND printf('%04d', b.expense_year) = control.calculation_control_base_year
LEFT JOIN (
    SELECT lease_id, item_id, round(sum(amount), 2) AS total FROM invoice_lines WHERE year(due_date) = 2024 GROUP BY ALL
) i ON i.lease_id = c.lease_id AND i.item_id = c.item_id
GROUP BY c.lease_id, c.item_id
