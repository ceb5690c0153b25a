WITH unpaid AS (
    SELECT l.property_id, d.due_date, if(d.full_payment_date IS NULL, i.amount_due, i.original_amount) AS due
    FROM invoices i
    JOIN invoice_ledger_load d USING (invoice_number)
    LEFT JOIN live_leases l ON l.id = i.lease_id
    WHERE due > 0 AND i.is_reversed IS NOT TRUE
        AND (d.invoice_date > DATE '2025-07-01' OR d.full_payment_date <= DATE '2025-07-01') IS NOT TRUE
)
SELECT property_id, count(*) AS open_invoices, min(due_date) AS oldest_due, round(sum(due), 2) AS total_due,
    round(sum(if(due_date >= DATE '2025-07-01', due, 0)), 2) AS not_yet_due,
    round(sum(if(due_date BETWEEN DATE '2025-06-01' AND DATE '2025-06-30', due, 0)), 2) AS days_1_to_30,
    round(sum(if(due_date BETWEEN DATE '2025-05-02' AND DATE '2025-05-31', due, 0)), 2) AS days_31_to_60,
    round(sum(if(due_date BETWEEN DATE '2025-04-02' AND DATE '2025-05-01', due, 0)), 2) AS days_61_to_90,
    round(sum(if(due_date < DATE '2025-04-02', due, 0)), 2) AS days_over_90,
    round(sum(if(due_date IS NULL, due, 0)), 2) AS undated
FROM unpaid
GROUP BY property_id
