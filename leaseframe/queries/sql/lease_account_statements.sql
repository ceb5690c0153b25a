WITH postings AS (
    SELECT lease_id, 'invoice' AS kind, invoice_id AS source_id, invoice_date AS line_date, amount FROM debits
    UNION ALL SELECT lease_id, 'payment', id, paid_date, -amount FROM receipts
),
numbered AS (
    SELECT lease_id, 0 AS line_number, 'opening' AS kind, NULL AS source_id, DATE '2025-01-01' AS line_date,
        coalesce(sum(amount) FILTER (line_date < DATE '2025-01-01'), 0) AS amount
    FROM postings
    WHERE postings.line_date <= DATE '2025-07-01'
    GROUP BY lease_id
    UNION ALL
    SELECT lease_id, row_number() OVER (PARTITION BY lease_id ORDER BY line_date, kind, source_id), kind, source_id,
        line_date, amount
    FROM postings
    WHERE line_date BETWEEN DATE '2025-01-01' AND DATE '2025-07-01'
)
SELECT lease_id, line_number, t.name AS tenant_name, kind, source_id, line_date, amount::DECIMAL(18, 2) AS amount,
    (sum(amount) OVER (PARTITION BY lease_id ORDER BY line_number))::DECIMAL(18, 2) AS balance
FROM numbered
JOIN live_leases l ON l.id = lease_id
LEFT JOIN live_tenants t ON t.id = l.primary_tenant_id
