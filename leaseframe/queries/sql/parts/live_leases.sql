SELECT * FROM leases WHERE deleted_at IS NULL
