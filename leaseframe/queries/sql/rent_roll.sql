SELECT property_id, unit_id, lease_id, area, annual_rent, annual_other FROM roll_rows
