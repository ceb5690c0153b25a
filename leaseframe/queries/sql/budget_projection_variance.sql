WITH amounts AS (
    SELECT property_id, day, cell, NULL AS revenue FROM budget_cells
    UNION ALL
    SELECT property_id, day, NULL, revenue FROM named_revenue WHERE year(day) = 2026
),
grid AS (SELECT property_id, make_date(2026, unnest(range(1, 13)), 1) AS day
    FROM (SELECT DISTINCT property_id FROM amounts))
SELECT property_id, day AS month, coalesce(sum(cell), 0)::DECIMAL(18, 2) AS budget,
    coalesce(sum(revenue), 0) AS projected,
    CASE WHEN round(projected, 2) <> 0 THEN budget / projected END AS budget_ratio
FROM grid
LEFT JOIN amounts USING (property_id, day)
GROUP BY property_id, day
