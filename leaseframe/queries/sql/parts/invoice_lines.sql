SELECT lease_id, due_date, line.item_id, line.amount
FROM (SELECT *, unnest(lines) AS line FROM rent_invoices WHERE deleted_at IS NULL)
WHERE line.amount IS NOT NULL
