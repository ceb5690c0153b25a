WITH first_refunds AS (
    SELECT invoice_number, first(refunded ORDER BY deposit_id) AS refunds
    FROM deposit_refunds_and_credit_letters
    GROUP BY invoice_number
),
lines AS (
    SELECT d.id AS deposit_id, d.lease_id, l.property_id, u.name AS unit_name, t.name AS tenant_name, d.deposit_type,
        if(d.refundable, 'Yes', 'No') AS refundable, d.invoice_number, i.state, i.original_amount, i.amount_paid,
        i.full_payment_date AS paid_date,
        round(coalesce(f.refunds, 0) - if(i.is_reversed, coalesce(i.reversed_amount, 0), 0), 2) AS refunded
    FROM live_deposits d
    JOIN live_units u ON u.id = d.unit_id
    JOIN live_tenants t ON t.id = d.tenant_id
    JOIN placed_leases l ON l.id = d.lease_id AND l.status <> 'canceled'
    LEFT JOIN invoice_ledger_load i USING (invoice_number)
    LEFT JOIN first_refunds f USING (invoice_number)
    WHERE d.invoice_number <> ''
)
SELECT *, round(coalesce(amount_paid, 0) - refunded, 2) AS balance FROM lines
