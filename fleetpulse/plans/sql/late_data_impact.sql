WITH d AS (
  SELECT *, make_timestamp((ctime_epoch - ctime_epoch % 3600) * 1000000) AS hour_start FROM monitored_messages
  WHERE vin IS NOT NULL AND ctime_epoch >= 946684800 AND ctime_epoch < 4102444800)
SELECT vehicleFactory, hour_start, count(DISTINCT vin) AS vehicles_all,
       count(DISTINCT vin) FILTER (WHERE arrival_ts < hour_start + INTERVAL 70 MINUTE) AS vehicles_on_time,
       count(DISTINCT vin) - count(DISTINCT vin) FILTER (WHERE arrival_ts < hour_start + INTERVAL 70 MINUTE) AS missed
FROM d GROUP BY vehicleFactory, hour_start
