WITH agreed AS (
    SELECT lease_id, item_id, date_trunc('month', day)::DATE AS month, sum(amount) AS due
    FROM bills
    JOIN live_leases l ON l.id = lease_id
    WHERE status <> 'canceled' AND day >= lease_start
        AND (day > lease_termination OR month_to_month IS NOT TRUE AND day > lease_end) IS NOT TRUE
    GROUP BY ALL
),
sent AS (
    SELECT lease_id, item_id, date_trunc('month', due_date)::DATE AS month,
        sum(amount::VARCHAR::DECIMAL(18, 2)) AS asked
    FROM invoice_lines
    WHERE lease_id IN (SELECT id FROM live_leases)
    GROUP BY ALL
)
SELECT lease_id, item_id, month, coalesce(due, 0) AS expected, coalesce(asked, 0) AS invoiced,
    invoiced - expected AS difference,
    CASE
        WHEN asked IS NULL THEN 'not_invoiced'
        WHEN due IS NULL THEN 'not_agreed'
        WHEN difference < 0 THEN 'under_billed'
        ELSE 'over_billed'
    END AS finding
FROM agreed
FULL JOIN sent USING (lease_id, item_id, month)
WHERE item_id IS NOT NULL AND month BETWEEN DATE '2024-01-01' AND DATE '2025-07-01' AND difference <> 0
