WITH steps AS (
    SELECT *
    FROM (SELECT *, unnest(p.steps) AS s FROM (SELECT id AS lease_id, unnest(late_charges) AS p FROM live_leases))
    WHERE p.deleted_at IS NULL AND s.deleted_at IS NULL
),
debts AS (
    SELECT lease_id, due_date, grouping(invoice_id) = 1 AS by_lease, list(invoice_id) AS ids, sum(amount) AS debt
    FROM debits
    GROUP BY lease_id, due_date, ROLLUP (invoice_id)
),
counted AS (
    SELECT d.*, p.id AS policy_id, s.id AS step_id, p.suppress_charge_under, p.minimum_lease_balance, s.flat_amount,
        s.percentage, due_date + greatest(floor(s.grace_days), 0)::INT + 1 AS first_day,
        if(s.late_charge_type = 'Recurring', greatest(s.repeat_factor, 1), NULL) * CASE s.frequency
            WHEN 'Daily' THEN INTERVAL 1 DAY WHEN 'Weekly' THEN INTERVAL 7 DAY WHEN 'Monthly' THEN INTERVAL 1 MONTH
        END AS period,
        unnest(range(greatest((DATE '2025-07-01' - first_day) * 86400.0 / epoch(period) + 2, 1)::INT))::INT AS n
    FROM debts d
    JOIN steps ON steps.lease_id = d.lease_id AND d.by_lease = (p.process_by IS NOT DISTINCT FROM 'Lease')
),
dated AS (SELECT *, coalesce(first_day + n * period, first_day)::DATE AS fee_date FROM counted),
owing AS (
    SELECT *,
        debt - (
            SELECT coalesce(sum(amount), 0) FROM receipts r
            WHERE r.lease_id = d.lease_id AND r.paid_date < d.fee_date AND list_contains(d.ids, r.invoice_id)
        ) AS overdue,
        (SELECT sum(amount) FROM debits i WHERE i.lease_id = d.lease_id AND i.due_date < d.fee_date) - (
            SELECT coalesce(sum(amount), 0) FROM receipts r WHERE r.lease_id = d.lease_id AND r.paid_date < d.fee_date
        ) AS balance
    FROM dated d
    WHERE fee_date <= DATE '2025-07-01'
)
SELECT lease_id, list_min(ids) AS invoice_id, due_date, policy_id, step_id, fee_date, overdue,
    round(coalesce(flat_amount::VARCHAR::DECIMAL(18, 2), overdue * percentage::DECIMAL(14, 6) * 0.01), 2) AS fee
FROM owing
WHERE overdue > 0 AND fee > 0 AND fee >= coalesce(suppress_charge_under, 0)::DECIMAL(18, 2)
    AND balance > coalesce(minimum_lease_balance, 0)::DECIMAL(18, 2)
