SELECT property_id, count(DISTINCT lease_id) AS leases, sum(r.annual_rent) AS annual_rent,
    sum(r.annual_rent * greatest(lease_end - DATE '2025-07-01', 0) / 365.25) / sum(r.annual_rent) AS weighted_years,
    sum(if(lease_end < DATE '2026-07-01', r.annual_rent, 0)) AS rent_at_risk
FROM roll_rows r
WHERE round(r.annual_rent, 2) > 0 AND lease_end IS NOT NULL
GROUP BY property_id
