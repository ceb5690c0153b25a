-- Whether an item is rent, other or both in a property.
SELECT id AS property_id, c.item_id,
    bool_or(c.base_rent IS TRUE) AS is_rent, bool_or(c.base_rent IS NOT TRUE) AS is_other
FROM (SELECT id, unnest(charge_controls) AS c FROM live_properties)
WHERE c.deleted_at IS NULL
GROUP BY ALL
