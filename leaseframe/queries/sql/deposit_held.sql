SELECT lease_id, min(d.deposit_id) AS first_deposit_id, first(d.unit_name ORDER BY d.deposit_id) AS unit_name,
    g.amount_paid AS paid, round(sum(coalesce(d.refunded, 0)), 2) AS refunded,
    round(coalesce(g.amount_paid, 0) - sum(coalesce(d.refunded, 0)), 2) AS held
FROM deposit_refunds_and_credit_letters d
LEFT JOIN lease_ledger g USING (lease_id)
WHERE lease_id IS NOT NULL
GROUP BY lease_id, g.amount_paid
