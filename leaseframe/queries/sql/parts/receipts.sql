SELECT DISTINCT id, lease_id, invoice_id, paid_date, amount::VARCHAR::DECIMAL(18, 2) AS amount
FROM rent_payments
WHERE deleted_at IS NULL AND amount IS NOT NULL AND paid_date IS NOT NULL
