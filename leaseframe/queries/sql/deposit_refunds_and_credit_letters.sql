SELECT d.id AS deposit_id, d.lease_id, u.name AS unit_name, d.deposit_type, if(d.refundable, 'YES', 'NO') AS refundable,
    d.invoice_number, round(d.refunded, 2) AS refunded, d.letter_of_credit_amount AS letter_amount,
    d.letter_of_credit_bank AS letter_bank, d.letter_of_credit_expiration_date AS letter_expiration,
    if(d.letter_of_credit_attachment IS NULL, 'NO', 'YES') AS has_attachment
FROM live_deposits d
JOIN placed_units u ON u.id = d.unit_id
