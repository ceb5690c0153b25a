SELECT u.property_id,
    round(sum(coalesce(m.old_rent, 0)), 2) AS opening_rent,
    round(sum(if(m.change = 'added', m.new_rent, 0)), 2) AS new_rent,
    round(sum(if(m.change = 'ended', m.old_rent, 0)), 2) AS ended_rent,
    round(sum(if(m.new_rent > m.old_rent, m.new_rent - m.old_rent, 0)), 2) AS raised_rent,
    round(sum(if(m.new_rent < m.old_rent, m.old_rent - m.new_rent, 0)), 2) AS lowered_rent,
    round(sum(coalesce(m.new_rent, 0)), 2) AS closing_rent
FROM rent_roll_snapshot_merge m
JOIN live_units u ON u.id = m.unit_id
GROUP BY u.property_id
