SELECT *, order_entry_item_id AS item_id FROM lease_recurring_charges WHERE deleted_at IS NULL
