SELECT vehicleFactory, count(*) AS n_hours,
       CASE WHEN count(*) = 1 THEN max(vehicles) ELSE regr_intercept(vehicles, t) END AS intercept,
       CASE WHEN count(*) = 1 THEN 0.0 ELSE regr_slope(vehicles, t) END AS slope,
       CASE WHEN var_pop(vehicles) = 0 THEN NULL ELSE regr_r2(vehicles, t) END AS r2
FROM hourly_grid GROUP BY vehicleFactory
