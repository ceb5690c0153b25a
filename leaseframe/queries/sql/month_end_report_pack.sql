WITH placed AS (
    SELECT 'summarized_rent_roll_report' AS report, property_id FROM summarized_rent_roll_report
    UNION ALL SELECT 'occupied_area_report', property_id FROM occupied_area_report
    UNION ALL SELECT 'lease_expiration_report', property_id FROM lease_expiration_report
    UNION ALL SELECT 'deposit_report', property_id FROM deposit_report
    UNION ALL SELECT 'missing_sales_report', l.property_id FROM missing_sales_report JOIN leases l ON l.id = lease_id
)
SELECT report, p.company_relation_id, count(*) AS row_count FROM placed JOIN properties p ON p.id = property_id
GROUP BY ALL
UNION ALL
SELECT 'projected_revenue_5y_report', company_relation_id, count(*) FROM projected_revenue_5y_report GROUP BY ALL
