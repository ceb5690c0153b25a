SELECT property_id, day AS projection_date, count(DISTINCT lease_id) AS leases, sum(revenue) AS revenue
FROM scheduled
WHERE holdover AND year(day) = 2026
GROUP BY property_id, day
