WITH rents AS (
    SELECT company_relation_id, tenant_id, tenant_name, count(DISTINCT lease_id) AS leases,
        round(sum(annual_rent), 2) AS rent,
        round(sum(sum(annual_rent)) OVER (PARTITION BY company_relation_id), 2) AS company_rent
    FROM roll_rows
    GROUP BY company_relation_id, tenant_id, tenant_name
)
SELECT company_relation_id, tenant_id, tenant_name,
    row_number() OVER (PARTITION BY company_relation_id ORDER BY rent DESC, tenant_id)::INT AS tenant_rank,
    leases, rent AS annual_rent, rent / nullif(company_rent, 0) AS rent_share
FROM rents
WHERE tenant_id IS NOT NULL
QUALIFY tenant_rank <= 10
