WITH premises AS (
    SELECT lu.lease_id, count(*) AS unit_rows, max(u.total_square_footage) AS area,
        string_agg(DISTINCT u.name, '/' ORDER BY u.name) AS unit_names
    FROM live_lease_units lu
    JOIN live_units u ON u.id = lu.unit_id
    GROUP BY lu.lease_id
),
totals AS (
    SELECT lease_id, datediff('month', month, DATE '2025-07-15') AS back, sum(sales_volume) AS total
    FROM live_sales
    WHERE transaction_date BETWEEN DATE '2024-07-15' AND DATE '2025-07-15'
    GROUP BY ALL
),
grid AS (
    SELECT p.*, l.tenant_name, t.* EXCLUDE (lease_id), unnest(range(13))::INT AS back
    FROM premises p
    JOIN placed_leases l ON l.id = p.lease_id
    LEFT JOIN (SELECT *, count(*) AS copies FROM percentage_terms GROUP BY ALL) t USING (lease_id)
    WHERE p.lease_id IN (SELECT lease_id FROM totals)
),
cells AS (
    SELECT *, round(coalesce(total, 0) * unit_rows * coalesce(copies, 1), 2) AS sales,
        (DATE '2025-07-15' - to_months(back)) BETWEEN overage_start_date + 1 AND overage_end_date AS is_due,
        CASE
            WHEN NOT is_due THEN '   '
            WHEN is_due AND sales >= 0 THEN if(sales = 0, ' * ', 'CER')
            ELSE 'Not_end'
        END AS mark
    FROM grid
    LEFT JOIN totals USING (lease_id, back)
)
SELECT lease_id, overage_start_date, overage_end_date, months_frequency, item_id, sale_type, unit_names, area,
    tenant_name,
    max(sales) FILTER (back = 0) AS sales_0,
    max(sales) FILTER (back = 1) AS sales_1,
    max(sales) FILTER (back = 2) AS sales_2,
    max(sales) FILTER (back = 3) AS sales_3,
    max(sales) FILTER (back = 4) AS sales_4,
    max(sales) FILTER (back = 5) AS sales_5,
    max(sales) FILTER (back = 6) AS sales_6,
    max(sales) FILTER (back = 7) AS sales_7,
    max(sales) FILTER (back = 8) AS sales_8,
    max(sales) FILTER (back = 9) AS sales_9,
    max(sales) FILTER (back = 10) AS sales_10,
    max(sales) FILTER (back = 11) AS sales_11,
    max(sales) FILTER (back = 12) AS sales_12,
    max(mark) FILTER (back = 0) AS status_0,
    max(mark) FILTER (back = 1) AS status_1,
    max(mark) FILTER (back = 2) AS status_2,
    max(mark) FILTER (back = 3) AS status_3,
    max(mark) FILTER (back = 4) AS status_4,
    max(mark) FILTER (back = 5) AS status_5,
    max(mark) FILTER (back = 6) AS status_6,
    max(mark) FILTER (back = 7) AS status_7,
    max(mark) FILTER (back = 8) AS status_8,
    max(mark) FILTER (back = 9) AS status_9,
    max(mark) FILTER (back = 10) AS status_10,
    max(mark) FILTER (back = 11) AS status_11,
    max(mark) FILTER (back = 12) AS status_12
FROM cells
GROUP BY ALL
