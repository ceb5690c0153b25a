WITH turnover AS (
    SELECT lease_id, round(sum(sales_volume), 2) AS sales_total, count(DISTINCT month) AS months_reported
    FROM live_sales
    WHERE sales_volume IS NOT NULL AND transaction_date BETWEEN DATE '2024-07-01' AND DATE '2025-06-30'
    GROUP BY lease_id
),
costs AS (
    SELECT lease_id, round(sum(annual_rent) + sum(annual_other), 2) AS annual_cost, sum(area) AS area
    FROM rent_roll
    GROUP BY lease_id
)
SELECT *, CASE WHEN sales_total > 0 THEN annual_cost / sales_total END AS cost_ratio,
    CASE WHEN area > 0 THEN sales_total / area END AS sales_psf
FROM turnover
JOIN costs USING (lease_id)
