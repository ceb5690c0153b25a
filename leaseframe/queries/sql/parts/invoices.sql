SELECT DISTINCT * FROM invoice_ledger
