SELECT lease_id, count(*) AS invoices, round(sum(original_amount), 2) AS original_amount,
    round(sum(amount_due), 2) AS amount_due, round(sum(amount_paid), 2) AS amount_paid,
    round(sum(amount_refunded), 2) AS amount_refunded, round(sum(balance), 2) AS balance
FROM invoices
WHERE lease_id IS NOT NULL
GROUP BY lease_id
