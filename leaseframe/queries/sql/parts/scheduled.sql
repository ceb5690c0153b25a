-- The winning amount and its revenue per lease, unit, item and date: over five years, and in the holdover scenario.
WITH dates AS MATERIALIZED (
    SELECT false AS holdover, (DATE '2025-12-01' + to_months(n::INT))::DATE AS day FROM range(61) months(n)
    UNION ALL
    SELECT true, unnest([DATE '2025-12-31', DATE '2026-01-31'] || [make_date(2026, m, 28) FOR m IN range(2, 13)])
),
candidates AS MATERIALIZED (
    SELECT c.lease_id, c.unit_id, c.item_id, u.property_id, a.*, c.terminate_date, h.lease_end, h.status, h.since,
        h.over_on
    FROM live_charges c
    JOIN placed_units u ON u.id = c.unit_id
    JOIN lettings h ON h.lease_id = c.lease_id AND h.unit_id = c.unit_id
    JOIN live_amounts a ON a.charge_id = c.id
    WHERE c.item_id IS NOT NULL AND a.frequency IS NOT NULL AND (a.effective_date > h.lease_end) IS NOT TRUE
),
winners AS (
    SELECT *, last_day(day) AS month_end, if(frequency = 'Annually', amount / 12, amount) AS rate
    FROM candidates
    JOIN dates ON day >= since
    WHERE (day > terminate_date) IS NOT TRUE AND effective_date <= last_day(day)
        AND if(holdover, status = 'current', day < over_on)
        AND (frequency <> 'One Time' OR last_day(effective_date) = last_day(day))
    QUALIFY row_number() OVER (
        PARTITION BY holdover, day, lease_id, unit_id, item_id
        ORDER BY effective_date DESC, amount DESC NULLS LAST, charge_id, frequency
    ) = 1
)
SELECT *,
    amount * CASE
        WHEN frequency = 'Annually' THEN 1 / 12
        WHEN last_day(lease_end) = month_end THEN day(lease_end) / day(month_end)
        WHEN last_day(terminate_date) = month_end THEN day(terminate_date) / day(month_end)
        WHEN last_day(effective_date) = month_end THEN (month_end - effective_date + 1) / day(month_end)
        ELSE 1
    END AS own_part,
    lag(rate) OVER (PARTITION BY holdover, lease_id, unit_id, item_id ORDER BY day)
        * if(last_day(effective_date) = month_end, day(effective_date) - 1, 0) / day(month_end) AS earlier_part,
    coalesce(own_part + coalesce(earlier_part, 0), 0) AS revenue
FROM winners
