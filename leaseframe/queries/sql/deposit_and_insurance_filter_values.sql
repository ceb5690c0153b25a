SELECT l.property_id, 'deposit_type' AS list_name, d.deposit_type AS list_value,
    if(d.refundable, 'YES', 'NO') AS refundable
FROM placed_leases l
JOIN live_deposits d ON d.lease_id = l.id AND d.company_relation_id = l.company_relation_id
UNION
SELECT l.property_id, 'insurance_type', i.insurance_type, NULL
FROM expiring_insurance_report i
JOIN placed_leases l ON l.id = i.lease_id
