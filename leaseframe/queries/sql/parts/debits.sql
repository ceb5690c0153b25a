SELECT id AS invoice_id, lease_id, invoice_date, due_date, amount::VARCHAR::DECIMAL(18, 2) AS amount
FROM rent_invoices
WHERE deleted_at IS NULL AND amount IS NOT NULL AND due_date IS NOT NULL
