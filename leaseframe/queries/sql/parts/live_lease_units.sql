SELECT * FROM lease_units WHERE deleted_at IS NULL
