SELECT vehicleFactory, count(DISTINCT coalesce(vin, '(none)')) AS count,
       strftime(time_bucket(INTERVAL 1 MINUTE, arrival_ts) + INTERVAL 1 MINUTE, '%Y-%m-%d %H:%M:%S') AS ctime
FROM monitored_messages
WHERE ctime_epoch > floor(epoch_us(arrival_ts) / 1000000) - 30
GROUP BY vehicleFactory, time_bucket(INTERVAL 1 MINUTE, arrival_ts)
