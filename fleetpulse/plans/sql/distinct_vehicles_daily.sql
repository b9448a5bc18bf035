WITH d AS (
  SELECT *, CAST(make_timestamp(ctime_epoch * 1000000) AS DATE) AS event_date FROM monitored_messages
  WHERE vin IS NOT NULL AND ctime_epoch >= 946684800 AND ctime_epoch < 4102444800)
SELECT vehicleFactory, event_date, count(DISTINCT vin) AS vehicles, count(*) AS messages,
       count(*) FILTER (WHERE CAST(arrival_ts AS DATE) > event_date) AS late_messages
FROM d GROUP BY vehicleFactory, event_date
