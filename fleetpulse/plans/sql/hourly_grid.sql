-- Zero-filled hourly active vehicles per manufacturer, from its first hour to
-- the hour of the archive's last arrival.
WITH h AS (
  SELECT vehicleFactory, date_trunc('hour', arrival_ts) AS hs,
         count(DISTINCT vin) + max(CASE WHEN vin IS NULL THEN 1 ELSE 0 END) AS v
  FROM monitored_messages GROUP BY vehicleFactory, date_trunc('hour', arrival_ts)),
last AS (SELECT date_trunc('hour', max(arrival_ts)) AS lh FROM telemetry_messages),
f AS (SELECT vehicleFactory, min(hs) AS fh FROM h GROUP BY vehicleFactory),
g AS (SELECT f.vehicleFactory, unnest(generate_series(fh, lh, INTERVAL 1 HOUR)) AS hour_start FROM f, last)
SELECT g.vehicleFactory, g.hour_start, coalesce(h.v, 0) AS vehicles,
       row_number() OVER (PARTITION BY g.vehicleFactory ORDER BY g.hour_start) - 1 AS t
FROM g LEFT JOIN h ON h.vehicleFactory = g.vehicleFactory AND h.hs = g.hour_start
