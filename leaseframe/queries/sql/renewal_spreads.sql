WITH days AS (
    SELECT id AS lease_id, unnest([true, false]) AS opens, unnest([lease_start, lease_end]) AS day FROM live_leases
),
in_effect AS (
    SELECT DISTINCT ON (c.id, d.opens) c.lease_id, c.unit_id, d.opens, a.amount * coalesce(f.per_year, 0) AS annual
    FROM live_charges c
    JOIN days d ON d.lease_id = c.lease_id
    JOIN live_amounts a ON a.charge_id = c.id
    LEFT JOIN recurring_frequencies f USING (frequency)
    WHERE c.item_id = 'RENT' AND a.amount IS NOT NULL AND a.frequency <> 'One Time'
        AND a.effective_date <= d.day AND (c.terminate_date < d.day) IS NOT TRUE
    ORDER BY a.effective_date DESC, annual DESC
),
rents AS (SELECT lease_id, unit_id, opens, round(sum(annual), 2) AS rent FROM in_effect GROUP BY ALL HAVING rent > 0)
SELECT r.lease_id, r.previous_lease_id, count(*) AS units, round(sum(old.rent), 2) AS closing_rent,
    round(sum(new.rent), 2) AS opening_rent, opening_rent / closing_rent - 1 AS spread
FROM renewal_chains r
JOIN rents new ON new.lease_id = r.lease_id AND new.opens
JOIN rents old ON old.lease_id = r.previous_lease_id AND old.unit_id = new.unit_id AND NOT old.opens
GROUP BY r.lease_id, r.previous_lease_id
