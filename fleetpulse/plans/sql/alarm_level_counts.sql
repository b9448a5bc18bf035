SELECT vehicle_factory, alarm_type, alarm_level, date_trunc('hour', alarm_time) AS hour_start,
       count(DISTINCT alarm_id) AS alarms, count(DISTINCT vin) AS vehicles, max(alarm_value) AS max_value
FROM alarm_records GROUP BY vehicle_factory, alarm_type, alarm_level, date_trunc('hour', alarm_time)
