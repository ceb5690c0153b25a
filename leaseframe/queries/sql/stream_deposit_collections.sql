SELECT l.property_id, count(*) AS invoices, count(*) FILTER (i.is_reversed) AS reversed_invoices,
    round(coalesce(sum(i.original_amount) FILTER (i.is_reversed IS NOT TRUE), 0), 2) AS billed,
    round(coalesce(sum(i.amount_paid) FILTER (i.is_reversed IS NOT TRUE), 0), 2) AS paid,
    round(coalesce(sum(i.amount_due) FILTER (i.is_reversed IS NOT TRUE), 0), 2) AS due
FROM invoices i
LEFT JOIN live_leases l ON l.id = i.lease_id
GROUP BY l.property_id
