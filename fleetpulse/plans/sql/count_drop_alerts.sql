WITH y AS (
  SELECT *, avg(vehicles) OVER w AS baseline, count(*) OVER w AS n FROM hourly_grid
  WINDOW w AS (PARTITION BY vehicleFactory ORDER BY hour_start ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING))
SELECT vehicleFactory, hour_start, vehicles, baseline FROM y
WHERE n = 24 AND baseline >= 5 AND vehicles < 0.5 * baseline
