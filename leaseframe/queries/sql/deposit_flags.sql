SELECT l.id AS lease_id, count(d.id) AS deposits, if(count(d.id) > 0, 'YES', 'NO') AS has_deposit,
    if(min(d.refundable) <> max(d.refundable), 'MANY', if(max(d.refundable), 'YES', 'NO')) AS refundable
FROM live_leases l
LEFT JOIN live_deposits d ON d.lease_id = l.id
GROUP BY l.id
