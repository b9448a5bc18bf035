WITH w AS (
  SELECT vehicleFactory, strftime(date_trunc('minute', arrival_ts) + INTERVAL 60 SECOND, '%Y-%m-%d %H:%M:%S') AS t,
         count(DISTINCT vin) + max(CASE WHEN vin IS NULL THEN 1 ELSE 0 END) AS n
  FROM monitored_messages GROUP BY vehicleFactory, date_trunc('minute', arrival_ts))
SELECT substr(t, 1, 10) AS day_of_year, t AS processTime, 'dataInputMonitor' AS monitoring_type,
       '{"vehiclefactory":' || to_json(vehicleFactory) || ',"count":' || n || ',"ctime":"' || t || '"}' AS monitoring_values
FROM w
