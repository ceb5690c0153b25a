WITH controls AS (
    SELECT first(recovery_control ORDER BY id) AS e
    FROM lease_recurring_charges
    WHERE recovery_control_id IS NOT NULL AND recovery_control IS NOT NULL
    GROUP BY recovery_control_id
),
late_fees AS (SELECT unnest(late_charges) AS e FROM leases),
deletions(view_name, times) AS (
    VALUES
    ('stg_properties', (SELECT list(deleted_at) FROM properties)),
    ('stg_units', (SELECT list(deleted_at) FROM units)),
    ('stg_tenants', (SELECT list(deleted_at) FROM tenants)),
    ('stg_leases', (SELECT list(deleted_at) FROM leases)),
    ('stg_lease_units', (SELECT list(deleted_at) FROM lease_units)),
    ('stg_lease_recurring_charges', (SELECT list(deleted_at) FROM lease_recurring_charges)),
    ('stg_lease_recurring_charge_amounts', (SELECT list(deleted_at) FROM lease_recurring_charge_amounts)),
    ('stg_lease_deposits', (SELECT list(deleted_at) FROM lease_deposits)),
    ('stg_lease_options', (SELECT list(deleted_at) FROM lease_options)),
    ('stg_sales_entry', (SELECT list(deleted_at) FROM sales_entry)),
    ('stg_property_charge_controls',
        (SELECT list(e.deleted_at) FROM (SELECT unnest(charge_controls) AS e FROM properties))),
    ('stg_property_square_footage_items',
        (SELECT list(e.deleted_at) FROM (SELECT unnest(square_footage_items) AS e FROM properties))),
    ('stg_unit_square_footage_items',
        (SELECT list(e.deleted_at) FROM (SELECT unnest(square_footage_items) AS e FROM units))),
    ('stg_unit_utilities', (SELECT list(e.deleted_at) FROM (SELECT unnest(utilities) AS e FROM units))),
    ('stg_rent_percentages', (SELECT list(e.deleted_at) FROM (SELECT unnest(rent_percentages) AS e FROM leases))),
    ('stg_insurances', (SELECT list(e.deleted_at) FROM (SELECT unnest(insurances) AS e FROM leases))),
    ('stg_lease_late_charges', (SELECT list(e.deleted_at) FROM late_fees)),
    ('stg_lease_late_charge_steps', (SELECT list(s.deleted_at) FROM (SELECT unnest(e.steps) AS s FROM late_fees))),
    ('stg_lease_recurring_charge_cpi_controls',
        (SELECT list(e.deleted_at) FROM (SELECT unnest(cpi_controls) AS e FROM lease_recurring_charges))),
    ('stg_cpi_history',
        (SELECT list(e.deleted_at) FROM (SELECT unnest(cpi_history) AS e FROM lease_recurring_charges))),
    ('stg_lease_deposit_refunds', (SELECT list(e.deleted_at) FROM (SELECT unnest(refunds) AS e FROM lease_deposits))),
    ('stg_lease_recovery_control', (SELECT list(e.deleted_at) FROM controls)),
    ('stg_recovery_control_expense_category',
        (SELECT list(c.deleted_at) FROM (SELECT unnest(e.expense_categories) AS c FROM controls)))
)
SELECT view_name, coalesce(len(times), 0) AS source_rows,
    coalesce(len(times) - list_count(times), 0) AS staged_rows, coalesce(list_count(times), 0) AS deleted_rows
FROM deletions
