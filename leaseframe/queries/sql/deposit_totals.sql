SELECT p.company_relation_id, p.name AS property_name, count(*) AS deposits,
    round(sum(coalesce(d.original_amount, 0)), 2) AS original_amount,
    round(sum(coalesce(d.amount_paid, 0)), 2) AS amount_paid, round(sum(d.refunded), 2) AS refunded,
    round(sum(d.balance), 2) AS balance
FROM deposit_report d
JOIN live_properties p ON p.id = d.property_id
GROUP BY p.company_relation_id, p.name
