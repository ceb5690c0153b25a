WITH states AS (
    SELECT *,
        EXISTS (FROM lettings h WHERE h.unit_id = a.unit_id AND a.day >= h.since AND a.day < h.over_on) AS occupied
    FROM monthly_areas a
    WHERE year(day) <= 2025
)
SELECT property_id, day AS month, count(*) AS units, count(*) FILTER (occupied) AS occupied_units,
    coalesce(sum(area), 0) AS total_area, coalesce(sum(area) FILTER (occupied), 0) AS occupied_area,
    occupied_area / nullif(total_area, 0) AS occupancy
FROM states
GROUP BY property_id, day
