SELECT vehicleFactory, make_timestamp((ctime_epoch - ctime_epoch % 3600) * 1000000) AS hour_start,
       count(DISTINCT vin) + max(CASE WHEN vin IS NULL THEN 1 ELSE 0 END) AS vehicles, count(*) AS messages
FROM monitored_messages WHERE ctime_epoch >= 946684800 AND ctime_epoch < 4102444800
GROUP BY vehicleFactory, make_timestamp((ctime_epoch - ctime_epoch % 3600) * 1000000)
