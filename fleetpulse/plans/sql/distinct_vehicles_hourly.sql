SELECT vehicleFactory, date_trunc('hour', arrival_ts) AS window_start,
       date_trunc('hour', arrival_ts) + INTERVAL 1 HOUR AS window_end,
       count(DISTINCT vin) + max(CASE WHEN vin IS NULL THEN 1 ELSE 0 END) AS vehicles, count(*) AS messages
FROM monitored_messages GROUP BY vehicleFactory, date_trunc('hour', arrival_ts)
