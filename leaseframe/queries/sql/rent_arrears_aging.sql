WITH issued AS (SELECT * FROM debits WHERE invoice_date <= DATE '2025-07-01'),
paid AS (SELECT * FROM receipts WHERE paid_date <= DATE '2025-07-01'),
remainders AS (
    SELECT *, amount - (
        SELECT coalesce(sum(p.amount), 0) FROM paid p WHERE p.lease_id = i.lease_id AND p.invoice_id = i.invoice_id
    ) AS remainder
    FROM issued i
),
credits AS (
    SELECT lease_id, sum(amount) AS credit
    FROM (
        SELECT lease_id, amount FROM paid ANTI JOIN issued USING (lease_id, invoice_id)
        UNION ALL SELECT lease_id, -least(remainder, 0) FROM remainders
    )
    WHERE lease_id IN (SELECT id FROM live_leases)
    GROUP BY lease_id
),
settled AS (
    SELECT c.*, due_date, DATE '2025-07-01' - due_date AS days, coalesce(remainder, 0) AS owed,
        least(owed, greatest(credit - sum(owed) OVER (PARTITION BY c.lease_id ORDER BY due_date, invoice_id) + owed, 0))
            AS applied,
        owed - applied AS open
    FROM credits c
    LEFT JOIN remainders r ON r.lease_id = c.lease_id AND r.remainder > 0
)
SELECT lease_id, sum(if(days <= 0, open, 0)) AS not_due, sum(if(days BETWEEN 1 AND 30, open, 0)) AS days_1_30,
    sum(if(days BETWEEN 31 AND 60, open, 0)) AS days_31_60, sum(if(days BETWEEN 61 AND 90, open, 0)) AS days_61_90,
    sum(if(days > 90, open, 0)) AS days_over_90, min(due_date) FILTER (open > 0) AS oldest_due,
    credit - sum(applied) AS unapplied, sum(owed) - credit AS balance
FROM settled
GROUP BY lease_id, credit
