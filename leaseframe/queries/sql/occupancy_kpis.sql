SELECT * EXCLUDE (is_total, unit_class) FROM occupancy_by_unit_class WHERE is_total
