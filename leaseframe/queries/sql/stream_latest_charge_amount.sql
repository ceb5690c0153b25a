SELECT charge_id, effective_date, amount, frequency
FROM live_amounts
WHERE charge_id IS NOT NULL AND amount IS NOT NULL AND frequency <> 'One Time' AND effective_date <= DATE '2025-07-01'
QUALIFY row_number() OVER (PARTITION BY charge_id ORDER BY effective_date DESC, amount DESC, frequency) = 1
