WITH required AS (
    SELECT l.id AS lease_id, d.day::DATE AS day, count(*) OVER (PARTITION BY l.id)::INT AS required_days
    FROM live_leases l
    JOIN generate_series(DATE '2024-07-01', DATE '2025-06-30', INTERVAL 1 DAY) d(day) ON d.day >= l.lease_start
    WHERE l.status = 'current' AND (l.month_to_month OR l.lease_end IS NULL OR d.day <= l.lease_end)
),
uncovered AS (
    SELECT r.*, r.day - row_number() OVER (PARTITION BY r.lease_id ORDER BY r.day)::INT AS gap
    FROM required r
    ANTI JOIN (FROM policies WHERE insurance_type = 'General Liability') i
        ON i.lease_id = r.lease_id AND r.day BETWEEN i.effective_date AND i.expiration_date
)
SELECT lease_id, required_days, count(*)::INT AS uncovered_days, min(day) AS first_uncovered,
    max(days)::INT AS longest_gap
FROM (SELECT *, count(*) OVER (PARTITION BY lease_id, gap) AS days FROM uncovered)
GROUP BY lease_id, required_days
