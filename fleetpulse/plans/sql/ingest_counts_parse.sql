SELECT vehicleFactory, strftime(date_trunc('minute', arrival_ts) + INTERVAL 60 SECOND, '%Y-%m-%d %H:%M:%S') AS ctime,
       count(DISTINCT vin) + max(CASE WHEN vin IS NULL THEN 1 ELSE 0 END) AS "count",
       substr(strftime(date_trunc('minute', arrival_ts) + INTERVAL 60 SECOND, '%Y-%m-%d %H:%M:%S'), 1, 10) AS day_of_year
FROM monitored_messages GROUP BY vehicleFactory, date_trunc('minute', arrival_ts)
