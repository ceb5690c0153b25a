WITH texts AS (
    SELECT invoice_number, unnest([1, 2, 3]) AS which, unnest([invoice_date, due_date, full_payment_date]) AS text
    FROM invoices
),
days AS (
    SELECT *, split_part(split_part(text, 'T', 1), ' ', 1) AS head,
        CASE
            WHEN head SIMILAR TO '\d{4}-\d\d-\d\d' THEN try_strptime(head, '%Y-%m-%d')
            WHEN head SIMILAR TO '\d\d?/\d\d?/\d{4}' THEN try_strptime(head, '%m/%d/%Y')
        END::DATE AS day
    FROM texts
)
SELECT invoice_number, lease_id, state, original_amount, amount_paid, amount_refunded, is_reversed, reversed_amount,
    max(day) FILTER (which = 1 AND year(day) > 1) AS invoice_date,
    max(day) FILTER (which = 2 AND year(day) > 1) AS due_date,
    max(day) FILTER (which = 3 AND year(day) > 1) AS full_payment_date,
    count(*) FILTER (text <> '' AND (day IS NULL OR year(day) < 1))::INT AS bad_dates
FROM invoices
JOIN days USING (invoice_number)
GROUP BY ALL
