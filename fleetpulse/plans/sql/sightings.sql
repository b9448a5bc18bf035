-- Where each vehicle was seen: accepted bus messages and rows of all layers, names in plain form.
SELECT stage, upper(trim(vehicleFactory, ' ')) AS vehicleFactory, vin, seen FROM (
  SELECT 'bus' AS stage, vehicleFactory, vin, arrival_ts AS seen FROM monitored_messages
  UNION ALL SELECT 'ods', vehicleFactory, vin, load_ts FROM ods_records
  UNION ALL SELECT 'dwd', vehicleFactory, vin, load_ts FROM dwd_records
  UNION ALL SELECT 'alarm', vehicle_factory, vin, NULL FROM alarm_records)
