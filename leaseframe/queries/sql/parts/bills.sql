-- Every bill of every charge through the end of its lease, or of the reporting year if that is later.
WITH known AS (
    SELECT DISTINCT * FROM live_amounts
    WHERE amount IS NOT NULL AND frequency IS NOT NULL AND effective_date IS NOT NULL
),
prices AS (
    SELECT *, lead(effective_date) OVER (PARTITION BY charge_id ORDER BY effective_date) AS replaced_on
    FROM (
        SELECT DISTINCT ON (charge_id, effective_date) * FROM known WHERE frequency <> 'One Time'
        ORDER BY amount DESC, frequency
    )
),
counted AS (
    SELECT p.*, f.per_year, least(p.replaced_on - 1, greatest(l.lease_end, DATE '2025-12-31')) AS last_day,
        unnest(range((last_day - p.effective_date) * f.per_year // 360 + 2))::INT AS n
    FROM prices p
    JOIN recurring_frequencies f USING (frequency)
    JOIN live_charges c ON c.id = p.charge_id
    JOIN live_leases l ON l.id = c.lease_id
),
dated AS (
    SELECT charge_id, amount,
        (effective_date + if(per_year > 12, to_days(n * 364 // per_year), to_months(n * 12 // per_year)))::DATE AS day
    FROM counted
    WHERE day <= last_day
    UNION ALL
    SELECT charge_id, amount, effective_date FROM known WHERE frequency = 'One Time'
)
SELECT charge_id, c.lease_id, c.item_id, day, amount::VARCHAR::DECIMAL(18, 2) AS amount
FROM dated
JOIN live_charges c ON c.id = charge_id AND day <= coalesce(c.terminate_date, 'infinity')
