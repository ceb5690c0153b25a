WITH owned_properties AS (SELECT company_relation_id AS company, id FROM properties WHERE company IS NOT NULL),
owned_units AS (SELECT company, u.id FROM units u JOIN owned_properties p ON p.id = u.property_id),
links AS MATERIALIZED (
    SELECT *, row_number() OVER () AS place
    FROM (
        SELECT 'lease_units' AS table_name, lease_id, unit_id FROM lease_units
        UNION ALL BY NAME SELECT 'lease_options' AS table_name, lease_id, unit_id FROM lease_options
        UNION ALL BY NAME
        SELECT 'lease_recurring_charges' AS table_name, lease_id, unit_id, id AS charge_id FROM lease_recurring_charges
        UNION ALL BY NAME
        SELECT 'lease_deposits' AS table_name, lease_id, unit_id, tenant_id, invoice_number FROM lease_deposits
    )
),
shared_leases AS (
    SELECT company, l.id, l.property_id, l.primary_tenant_id FROM leases l JOIN owned_properties p ON p.id = l.property_id
    UNION
    SELECT company, l.id, l.property_id, l.primary_tenant_id
    FROM leases l JOIN links ON lease_id = l.id JOIN owned_units u ON u.id = unit_id
),
shared_links AS (
    SELECT company, links.* FROM links JOIN shared_leases ON id = lease_id
    UNION SELECT company, links.* FROM links JOIN owned_units ON id = unit_id
),
shared_tenants AS (
    SELECT company, primary_tenant_id AS id FROM shared_leases UNION SELECT company, tenant_id FROM shared_links
),
shared_units AS (SELECT * FROM owned_units UNION SELECT company, unit_id FROM shared_links),
shared_properties AS (
    SELECT * FROM owned_properties
    UNION SELECT company, property_id FROM shared_leases
    UNION SELECT company, property_id FROM shared_units JOIN units USING (id)
),
ledger_rows AS MATERIALIZED (SELECT lease_id, invoice_number, row_number() OVER () AS id FROM invoice_ledger),
shared_ledger_rows AS (
    SELECT company, r.id FROM ledger_rows r JOIN shared_leases l ON l.id = r.lease_id
    UNION SELECT company, id FROM ledger_rows JOIN shared_links USING (invoice_number)
),
of_leases AS (
    SELECT 'leases' AS table_name, id FROM leases
    UNION ALL SELECT 'sales_entry', lease_id FROM sales_entry
    UNION ALL SELECT 'percentage_rent_tiers', lease_id FROM percentage_rent_tiers
    UNION ALL SELECT 'rent_invoices', lease_id FROM rent_invoices
    UNION ALL SELECT 'rent_payments', lease_id FROM rent_payments
)
SELECT company AS company_relation_id, table_name, count(*) AS row_count
FROM (
    SELECT company, table_name FROM of_leases LEFT JOIN shared_leases USING (id)
    UNION ALL SELECT company, links.table_name FROM links LEFT JOIN shared_links USING (place)
    UNION ALL SELECT company, 'properties' FROM properties LEFT JOIN shared_properties USING (id)
    UNION ALL SELECT company, 'units' FROM units LEFT JOIN shared_units USING (id)
    UNION ALL SELECT company, 'tenants' FROM tenants LEFT JOIN shared_tenants USING (id)
    UNION ALL SELECT company, 'invoice_ledger' FROM ledger_rows LEFT JOIN shared_ledger_rows USING (id)
    UNION ALL SELECT company_relation_id, 'unit_status_feed' FROM unit_status_feed
    UNION ALL
    SELECT company, 'operating_expenses' FROM operating_expenses LEFT JOIN owned_properties p ON p.id = property_id
    UNION ALL
    SELECT company, 'lease_recurring_charge_amounts'
    FROM lease_recurring_charge_amounts LEFT JOIN shared_links ON charge_id = recurring_charge_id
)
GROUP BY ALL
