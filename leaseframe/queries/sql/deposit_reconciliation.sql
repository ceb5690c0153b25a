SELECT invoice_number, count(d.id) AS deposits, round(coalesce(sum(d.refunded), 0), 2) AS app_refunded,
    round(coalesce(max(i.amount_refunded), 0), 2) AS ledger_refunded,
    CASE
        WHEN count(i.invoice_number) = 0 THEN 'not_in_ledger'
        WHEN count(d.id) = 0 THEN 'no_deposit'
        WHEN count(d.id) > 1 THEN 'shared_invoice'
        WHEN bool_or(d.lease_id IS DISTINCT FROM i.lease_id) THEN 'lease_differs'
        ELSE if(app_refunded = ledger_refunded, 'matched', 'refund_differs')
    END AS finding
FROM live_deposits d
FULL JOIN invoices i USING (invoice_number)
WHERE invoice_number <> ''
GROUP BY invoice_number
