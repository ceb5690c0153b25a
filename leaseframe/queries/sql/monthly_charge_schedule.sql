SELECT lease_id, unit_id, item_id, day AS month, charge_id, amount, frequency, effective_date
FROM scheduled
WHERE NOT holdover
