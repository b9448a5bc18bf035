WITH RECURSIVE e AS (
  SELECT vehicleFactory, t, hour_start, vehicles, CAST(vehicles AS DOUBLE) AS ewma FROM hourly_grid WHERE t = 0
  UNION ALL
  SELECT g.vehicleFactory, g.t, g.hour_start, g.vehicles, 0.2 * g.vehicles + 0.8 * e.ewma
  FROM e JOIN hourly_grid g ON g.vehicleFactory = e.vehicleFactory AND g.t = e.t + 1)
SELECT vehicleFactory, hour_start, vehicles, ewma FROM e
