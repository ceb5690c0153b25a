WITH days AS (
    SELECT id AS unit_id, property_id, DATE '2023-01-01' + unnest(range(1096))::INT AS day FROM placed_units
),
empty_days AS (
    SELECT d.*, d.day - row_number() OVER (PARTITION BY d.unit_id ORDER BY d.day)::INT AS spell
    FROM days d
    ANTI JOIN lettings h ON h.unit_id = d.unit_id AND d.day BETWEEN h.since AND h.over_on
)
SELECT unit_id, property_id, min(day) AS first_day, max(day) AS last_day, count(*)::INT AS days
FROM empty_days
GROUP BY unit_id, property_id, spell
