WITH pairs AS (SELECT * FROM (VALUES ('bus', 'ods'), ('ods', 'dwd')) t(before, stage)),
hours AS (SELECT DISTINCT stage, vehicleFactory, date_trunc('hour', seen) AS hour FROM sightings
          WHERE vehicleFactory IS NOT NULL AND stage <> 'alarm'),
down AS (
  SELECT p.before, p.stage, h.vehicleFactory, h.hour FROM hours h JOIN pairs p ON h.stage = p.before
  WHERE NOT EXISTS (FROM hours o WHERE o.stage = p.stage AND o.vehicleFactory = h.vehicleFactory AND o.hour = h.hour)
    AND EXISTS (FROM hours o WHERE o.stage = p.stage AND o.vehicleFactory = h.vehicleFactory)),
runs AS (
  SELECT *, hour - to_hours(row_number() OVER (PARTITION BY stage, vehicleFactory ORDER BY hour)) AS run FROM down)
SELECT r.vehicleFactory, r.stage, min(r.hour) AS outage_start, max(r.hour) + INTERVAL 1 HOUR AS outage_end,
       count(DISTINCT s.vin) AS waiting_vehicles
FROM runs r JOIN sightings s ON s.stage = r.before AND s.vehicleFactory = r.vehicleFactory AND date_trunc('hour', s.seen) = r.hour
GROUP BY r.vehicleFactory, r.stage, r.run
