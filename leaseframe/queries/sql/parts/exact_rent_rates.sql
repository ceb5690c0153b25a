-- The sorted values whose percentiles the rent benchmarks approximate.
SELECT city, unit_class, list(annual_rent / area ORDER BY annual_rent / area) AS observed
FROM roll_rows
WHERE area > 0 AND round(annual_rent, 2) > 0
GROUP BY ALL
