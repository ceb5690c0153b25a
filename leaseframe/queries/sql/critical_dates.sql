WITH diary(lease_id, due_on, event, subject) AS (
    SELECT id, move_in, 'move_in', NULL FROM live_leases
    UNION SELECT id, intended_move_out, 'move_out', NULL FROM live_leases
    UNION SELECT id, lease_end, 'lease_end', NULL FROM live_leases
    UNION SELECT lease_id, expiration_date, 'insurance_expiry', insurance_type FROM policies
    UNION SELECT lease_id, notification_date, 'clause_notice', lease_category FROM live_clauses
    UNION SELECT lease_id, expiration_date, 'clause_expiry', lease_category FROM live_clauses
    UNION SELECT lease_id, letter_of_credit_expiration_date, 'credit_letter_expiry', letter_of_credit_bank
        FROM live_deposits
    UNION SELECT c.lease_id, a.effective_date, 'price_step', c.item_id
        FROM live_charges c JOIN live_amounts a ON a.charge_id = c.id
        WHERE a.frequency <> 'One Time' AND (c.terminate_date < a.effective_date) IS NOT TRUE
    UNION SELECT lease_id, control.next_adjustment_date, 'index_adjustment', item_id
        FROM (SELECT *, unnest(cpi_controls) AS control FROM live_charges)
        WHERE control.deleted_at IS NULL AND (terminate_date < control.next_adjustment_date) IS NOT TRUE
)
SELECT l.company_relation_id, l.property_id, d.lease_id, l.name AS lease_name, l.tenant_name, due_on, event, subject
FROM diary d
JOIN placed_leases l ON l.id = d.lease_id
WHERE due_on BETWEEN DATE '2025-07-01' AND DATE '2025-12-31' AND l.status <> 'canceled'
    AND (
        (l.lease_end < DATE '2025-07-01') IS NOT TRUE
        OR l.month_to_month AND (l.lease_termination < DATE '2025-07-01') IS NOT TRUE
    )
    AND (
        event NOT IN ('price_step', 'index_adjustment')
        OR (l.lease_end < due_on) IS NOT TRUE
        OR l.month_to_month AND (l.lease_termination < due_on) IS NOT TRUE
    )
