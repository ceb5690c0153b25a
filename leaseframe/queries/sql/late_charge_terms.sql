WITH fees AS (
    SELECT id AS lease_id, f, [s FOR s IN f.steps IF s.deleted_at IS NULL] AS steps
    FROM (SELECT id, unnest(late_charges) AS f FROM placed_leases)
    WHERE f.deleted_at IS NULL
)
SELECT lease_id, f.id AS policy_id, f.description, f.minimum_lease_balance, f.suppress_charge_under, f.process_by,
    s.id AS step_id, s.late_charge_type, s.grace_days, s.frequency || ': ' || s.repeat_factor AS frequency_label,
    s.calculation_type, coalesce(s.flat_amount, s.percentage) AS fee
FROM (SELECT lease_id, f, unnest(if(len(steps) > 0, steps, [NULL])) AS s FROM fees)
