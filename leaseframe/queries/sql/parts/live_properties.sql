SELECT * FROM properties WHERE deleted_at IS NULL
