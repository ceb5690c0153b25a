WITH owed AS (
    SELECT t.lease_id, m.month::DATE AS month
    FROM percentage_terms t
    JOIN live_leases l ON l.id = t.lease_id AND l.status <> 'canceled'
    JOIN generate_series(DATE '2022-07-01', DATE '2025-06-01', INTERVAL 1 MONTH) m(month)
        ON t.overage_start_date <= m.month AND coalesce(t.overage_end_date, 'infinity') >= last_day(m.month)
    EXCEPT
    SELECT lease_id, month FROM live_sales WHERE sales_volume IS NOT NULL
)
SELECT lease_id, min(month) AS first_month, max(month) AS last_month, count(*)::INT AS months
FROM (SELECT *, month - to_months(row_number() OVER (PARTITION BY lease_id ORDER BY month)::INT) AS run FROM owed)
GROUP BY lease_id, run
