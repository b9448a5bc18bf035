SELECT DISTINCT alarm_id, vehicle_factory, vin, alarm_time, alarm_type, alarm_level FROM alarm_records a
WHERE NOT EXISTS (SELECT 1 FROM dwd_records d WHERE d.vin = a.vin AND d.day_of_year = a.day_of_year)
