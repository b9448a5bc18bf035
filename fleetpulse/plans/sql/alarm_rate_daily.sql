WITH a AS (SELECT vehicle_factory AS vehicleFactory, day_of_year, count(DISTINCT alarm_id) AS alarms, count(DISTINCT vin) AS alarm_vehicles
           FROM alarm_records GROUP BY 1, 2),
d AS (SELECT vehicleFactory, day_of_year, count(DISTINCT vin) AS active_vehicles FROM dwd_records GROUP BY 1, 2),
j AS (SELECT coalesce(a.vehicleFactory, d.vehicleFactory) AS vehicleFactory, coalesce(a.day_of_year, d.day_of_year) AS day_of_year,
             coalesce(alarms, 0) AS alarms, coalesce(alarm_vehicles, 0) AS alarm_vehicles, coalesce(active_vehicles, 0) AS active_vehicles
      FROM a FULL JOIN d ON a.vehicleFactory = d.vehicleFactory AND a.day_of_year = d.day_of_year)
SELECT *, CASE WHEN active_vehicles > 0 THEN 100.0 * alarms / active_vehicles END AS alarms_per_100 FROM j
