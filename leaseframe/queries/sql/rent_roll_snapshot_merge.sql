WITH rolls AS (
    SELECT h.unit_id, h.lease_id, month(d.day) = 7 AS is_new, round(coalesce(s.annual_rent, 0), 2) AS rent
    FROM lettings h
    JOIN placed_units u ON u.id = h.unit_id
    JOIN (VALUES (DATE '2025-01-01'), (DATE '2025-07-01')) d(day) ON d.day >= h.since AND d.day < h.over_on
    LEFT JOIN roll_sums s ON s.lease_id = h.lease_id AND s.unit_id = h.unit_id AND s.day = d.day
)
SELECT unit_id, lease_id, max(rent) FILTER (NOT is_new) AS old_rent, max(rent) FILTER (is_new) AS new_rent,
    CASE
        WHEN bool_and(is_new) THEN 'added'
        WHEN NOT bool_or(is_new) THEN 'ended'
        ELSE if(min(rent) = max(rent), 'unchanged', 'changed')
    END AS change
FROM rolls
GROUP BY unit_id, lease_id
