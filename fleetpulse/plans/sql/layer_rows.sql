-- The three warehouse layers in one normalized shape.
SELECT 'ods' AS sourceType, vehicleFactory, vin, ctime, day_of_year, load_ts FROM ods_records
UNION ALL SELECT 'dwd', vehicleFactory, vin, ctime, day_of_year, load_ts FROM dwd_records
UNION ALL SELECT 'alarm', vehicle_factory, vin, alarm_time, day_of_year, CAST(NULL AS TIMESTAMP) FROM alarm_records
