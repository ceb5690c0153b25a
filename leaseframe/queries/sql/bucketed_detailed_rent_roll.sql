SELECT * FROM detailed_rent_roll_report
