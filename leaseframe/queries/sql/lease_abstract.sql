SELECT a.lease_id, l.name AS lease_name, l.status, l.lease_start, l.lease_end, l.tenant_name, l.tenant_email,
    g.amount_paid AS ledger_paid, g.balance AS ledger_balance, a.charges, coalesce(f.entries, []) AS late_charges,
    coalesce(d.entries, []) AS deposits, coalesce(c.entries, []) AS clauses
FROM (
    SELECT lease_id,
        list_sort(list(struct_pack(unit_id, charge_id, effective_date, item_id, amount, frequency, charge_status)))
            AS charges
    FROM abstract_charges GROUP BY lease_id
) a
LEFT JOIN placed_leases l ON l.id = a.lease_id AND l.has_tenant
LEFT JOIN lease_ledger g USING (lease_id)
LEFT JOIN (
    SELECT lease_id, list_sort(list(struct_pack(policy_id, grace_days, step_id, fee, frequency_label))) AS entries
    FROM late_charge_terms GROUP BY lease_id
) f USING (lease_id)
LEFT JOIN (
    SELECT lease_id,
        list_sort(list(struct_pack(deposit_id, deposit_type, refundable, invoice_number, refunded))) AS entries
    FROM deposit_refunds_and_credit_letters GROUP BY lease_id
) d USING (lease_id)
LEFT JOIN (
    SELECT lease_id, list_sort(list(struct_pack(clause_id, lease_category, expiration_date, description))) AS entries
    FROM unit_clauses GROUP BY lease_id
) c USING (lease_id)
