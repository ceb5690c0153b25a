SELECT u.property_id, unnest(['status', 'status_label', 'month_to_month']) AS list_name,
    unnest([
        l.status,
        if(l.status IN ('current', 'canceled', 'terminated', 'future'), upper(l.status[1]) || l.status[2:], 'null'),
        if(l.month_to_month, 'True', 'False')
    ]) AS list_value
FROM live_lease_units lu JOIN placed_units u ON u.id = lu.unit_id JOIN live_leases l ON l.id = lu.lease_id
UNION
SELECT u.property_id, 'status_with_end', l.status
FROM live_lease_units lu JOIN placed_units u ON u.id = lu.unit_id JOIN live_leases l ON l.id = lu.lease_id
WHERE l.lease_end IS NOT NULL
UNION
SELECT property_id, 'name', name FROM placed_leases
UNION
SELECT u.property_id, 'name_with_charge', l.name
FROM live_charges c JOIN placed_units u ON u.id = c.unit_id JOIN live_leases l ON l.id = c.lease_id
UNION
SELECT u.property_id, 'name_with_deposit', l.name
FROM live_deposits d JOIN placed_units u ON u.id = d.unit_id JOIN live_leases l ON l.id = d.lease_id
