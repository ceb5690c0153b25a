-- Deposits with the sum of their refunds.
SELECT *, list_sum([r.amount FOR r IN refunds IF r.deleted_at IS NULL]) AS refunded
FROM lease_deposits
WHERE deleted_at IS NULL
