SELECT * FROM units WHERE deleted_at IS NULL
