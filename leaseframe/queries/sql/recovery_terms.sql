WITH controls AS (
    SELECT c.lease_id, c.id AS charge_id, c.recovery_control_id, c.item_id, c.recovery_control.name AS control_name,
        c.recovery_control.calculation_control_base_year AS year,
        c.recovery_control.calculation_control_base_amount::VARCHAR::DECIMAL(38, 2) AS amount,
        [e.manual_percent FOR e IN c.recovery_control.expense_categories IF e.deleted_at IS NULL] AS percents
    FROM live_charges c
    JOIN placed_leases l ON l.id = c.lease_id AND l.month_to_month IS NOT NULL
    WHERE c.recovery_control IS NOT NULL AND c.recovery_control.deleted_at IS NULL
)
SELECT lease_id, charge_id, recovery_control_id, item_id, control_name, coalesce(year, '  ') AS base_year,
    coalesce(format('${:,.2f}', amount), ' ') AS base_amount, manual_percent
FROM (SELECT *, unnest(if(len(percents) > 0, percents, [NULL])) AS manual_percent FROM controls)
WHERE year IS NOT NULL OR amount IS NOT NULL OR manual_percent IS NOT NULL
