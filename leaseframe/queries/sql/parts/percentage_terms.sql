SELECT id AS lease_id, r.overage_start_date, r.overage_end_date, r.months_frequency, r.item_id, r.sale_type
FROM (SELECT id, unnest(rent_percentages) AS r FROM leases)
WHERE r.deleted_at IS NULL
