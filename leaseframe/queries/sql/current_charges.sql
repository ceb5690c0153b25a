SELECT charge_id, lease_id, unit_id, item_id, amount, frequency, effective_date FROM billed
WHERE day = DATE '2025-07-01'
