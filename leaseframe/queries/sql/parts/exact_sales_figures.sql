-- The sorted values whose percentiles the sales benchmarks approximate.
SELECT p.property_type, s.month, list(s.sales_volume ORDER BY s.sales_volume) AS observed
FROM live_sales s
JOIN live_leases l ON l.id = s.lease_id
JOIN live_properties p ON p.id = l.property_id
WHERE s.month IS NOT NULL AND s.sales_volume IS NOT NULL
GROUP BY ALL
