SELECT *, date_trunc('month', transaction_date)::DATE AS month FROM sales_entry WHERE deleted_at IS NULL
