WITH terms AS (
    SELECT DISTINCT ON (lease_id, item_id) *, if(months_frequency IN (1, 2, 3, 4, 6), months_frequency, 12) AS months
    FROM percentage_terms
    WHERE overage_start_date IS NOT NULL AND lease_id IN (SELECT id FROM live_leases WHERE status <> 'canceled')
    ORDER BY overage_start_date, overage_end_date DESC NULLS LAST, months_frequency NULLS LAST
),
tiers AS (
    SELECT lease_id, item_id, breakpoint::DECIMAL(20, 4) AS breakpoint, max(percentage)::DECIMAL(12, 6) * 0.01 AS rate,
        rate - lag(rate, 1, 0) OVER (PARTITION BY lease_id, item_id ORDER BY breakpoint) AS rise
    FROM percentage_rent_tiers
    WHERE deleted_at IS NULL AND breakpoint IS NOT NULL AND percentage IS NOT NULL
    GROUP BY lease_id, item_id, breakpoint
),
periods AS (
    SELECT lease_id, item_id, time_bucket(to_months(months), transaction_date) AS period_start,
        sum(sales_volume::VARCHAR::DECIMAL(18, 2)) AS sales,
        sum(sales) OVER (PARTITION BY lease_id, item_id, year(period_start) ORDER BY period_start) AS year_sales
    FROM terms
    JOIN live_sales USING (lease_id)
    WHERE sales_volume IS NOT NULL
        AND transaction_date BETWEEN overage_start_date AND coalesce(overage_end_date, 'infinity')
    GROUP BY lease_id, item_id, period_start
)
SELECT lease_id, item_id, period_start, sales, year_sales,
    round(sum(greatest(year_sales - breakpoint, 0) * rise), 2) AS earned,
    earned - lag(earned, 1, 0) OVER (PARTITION BY lease_id, item_id, year(period_start) ORDER BY period_start)
        AS rent_due
FROM periods
JOIN tiers USING (lease_id, item_id)
GROUP BY lease_id, item_id, period_start, sales, year_sales
