SELECT l.property_id, s.month, count(*) AS leases, round(sum(s.sales_total), 2) AS sales,
    round(sum(p.sales_total), 2) AS prior_sales, sales / prior_sales - 1 AS growth
FROM stream_monthly_sales s
JOIN stream_monthly_sales p ON p.lease_id = s.lease_id AND p.month = s.month - INTERVAL 1 YEAR
JOIN placed_leases l ON l.id = s.lease_id
WHERE s.month BETWEEN DATE '2024-07-01' AND DATE '2025-06-01' AND s.sales_total > 0 AND p.sales_total > 0
GROUP BY l.property_id, s.month
