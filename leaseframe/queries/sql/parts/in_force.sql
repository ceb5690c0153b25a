-- The lease-unit rows in force on the reporting date, repeats kept.
SELECT * FROM lettings WHERE since <= DATE '2025-07-01' AND over_on > DATE '2025-07-01'
