SELECT * FROM lease_options WHERE deleted_at IS NULL
