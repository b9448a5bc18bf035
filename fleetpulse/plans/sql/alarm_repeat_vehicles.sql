SELECT vin, alarm_type, min(vehicle_factory) AS vehicle_factory, count(DISTINCT alarm_id) AS alarms,
       min(alarm_time) AS first_alarm, max(alarm_time) AS last_alarm, max(alarm_level) AS max_level
FROM alarm_records GROUP BY vin, alarm_type HAVING count(DISTINCT alarm_id) >= 5
