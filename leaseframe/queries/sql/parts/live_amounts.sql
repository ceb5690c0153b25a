SELECT recurring_charge_id AS charge_id, amount, frequency, effective_date
FROM lease_recurring_charge_amounts
WHERE deleted_at IS NULL
