SELECT d.unit_id, l.name AS lease_name, count(*) AS detail_rows, sum(d.amount_fix) AS amount_total,
    sum(d.amount_fix * CASE d.frequency WHEN 'Monthly' THEN 12 WHEN 'Quarterly' THEN 4 WHEN 'Annually' THEN 1 END)
        AS annual_total
FROM detailed_rent_roll_report d
LEFT JOIN live_leases l ON l.id = d.lease_id
GROUP BY d.unit_id, l.name
