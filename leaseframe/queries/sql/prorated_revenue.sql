SELECT lease_id, unit_id, item_id, day AS month, revenue FROM scheduled WHERE NOT holdover AND year(day) >= 2026
