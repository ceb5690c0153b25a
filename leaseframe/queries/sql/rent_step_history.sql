WITH dated AS (
    SELECT DISTINCT ON (a.charge_id, a.effective_date) a.*, c.terminate_date
    FROM live_amounts a
    JOIN live_charges c ON c.id = a.charge_id AND a.effective_date <= coalesce(c.terminate_date, 'infinity')
    WHERE a.amount IS NOT NULL AND a.frequency <> 'One Time'
    ORDER BY a.amount DESC, a.frequency
),
steps AS (
    SELECT d.* FROM dated d
    ASOF LEFT JOIN dated p ON p.charge_id = d.charge_id AND d.effective_date > p.effective_date
    WHERE p.amount IS DISTINCT FROM d.amount OR p.frequency <> d.frequency
)
SELECT s.charge_id, s.effective_date AS valid_from, coalesce(n.effective_date - 1, s.terminate_date) AS valid_to,
    s.amount, s.frequency, p.amount AS previous_amount,
    if(p.frequency = s.frequency, s.amount / nullif(p.amount, 0), NULL) AS step_ratio
FROM steps s
ASOF LEFT JOIN steps p ON p.charge_id = s.charge_id AND s.effective_date > p.effective_date
ASOF LEFT JOIN steps n ON n.charge_id = s.charge_id AND s.effective_date < n.effective_date
