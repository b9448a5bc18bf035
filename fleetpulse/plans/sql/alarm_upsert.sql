SELECT DISTINCT * FROM alarm_records
