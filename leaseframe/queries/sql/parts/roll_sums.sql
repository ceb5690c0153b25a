-- The rent roll counts a pair's charges once for each distinct move-in until the day.
SELECT day, lease_id, unit_id, COLUMNS('^(monthly|annual|billed)_') * move_ins
FROM (
    SELECT *, (
        SELECT count(DISTINCT since) FROM lettings h
        WHERE h.lease_id = s.lease_id AND h.unit_id = s.unit_id AND h.since <= s.day
    ) AS move_ins
    FROM charge_sums s
)
