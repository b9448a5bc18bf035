WITH seen AS (
  SELECT vehicleFactory, vin, make_timestamp(ctime_epoch * 1000000) AS t FROM monitored_messages
  WHERE vin IS NOT NULL AND ctime_epoch >= 946684800 AND ctime_epoch < 4102444800),
periods AS (SELECT unnest(['hour', 'day', 'week']) AS period)
SELECT vehicleFactory, period, CAST(date_trunc(period, t) AS TIMESTAMP) AS period_start, count(DISTINCT vin) AS vehicles
FROM seen, periods GROUP BY vehicleFactory, period, CAST(date_trunc(period, t) AS TIMESTAMP)
