SELECT * FROM tenants WHERE deleted_at IS NULL
