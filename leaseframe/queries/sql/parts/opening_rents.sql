-- The rent per square foot at which each rent charge opened.
SELECT c.id AS charge_id, c.unit_id, a.effective_date AS opened_on, 12 * a.amount / u.total_square_footage AS actual_psf
FROM live_charges c
JOIN live_units u ON u.id = c.unit_id AND u.total_square_footage > 0
JOIN live_amounts a ON a.charge_id = c.id AND a.frequency = 'Monthly' AND a.amount > 0 AND a.effective_date IS NOT NULL
WHERE c.item_id = 'RENT'
QUALIFY row_number() OVER (PARTITION BY c.id ORDER BY a.effective_date, a.amount DESC) = 1
