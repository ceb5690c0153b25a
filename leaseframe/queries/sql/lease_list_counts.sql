SELECT p.company_relation_id, r.status, count(DISTINCT r.property_name) AS property_names,
    count(DISTINCT r.tenant_name) AS tenant_names, count(DISTINCT r.unit_name) AS unit_names,
    count(DISTINCT r.lease_name) AS lease_names
FROM lease_list_report r
JOIN live_properties p ON p.id = r.property_id
GROUP BY p.company_relation_id, ROLLUP (r.status)
