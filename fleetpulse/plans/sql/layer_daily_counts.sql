WITH o AS (SELECT *, count(*) AS c FROM ods_records GROUP BY ALL),
d AS (SELECT *, count(*) AS c FROM dwd_records GROUP BY ALL),
a AS (SELECT *, count(*) AS c FROM alarm_records GROUP BY ALL)
SELECT 'ods' AS sourceType, vehicleFactory, day_of_year, sum(c) AS row_count, count(DISTINCT vin) AS vehicles,
       sum(c) - count(*) AS repeated_rows, min(ctime) AS first_time, max(ctime) AS last_time
FROM o GROUP BY vehicleFactory, day_of_year
UNION ALL
SELECT 'dwd', vehicleFactory, day_of_year, sum(c), count(DISTINCT vin), sum(c) - count(*), min(ctime), max(ctime)
FROM d GROUP BY vehicleFactory, day_of_year
UNION ALL
SELECT 'alarm', vehicle_factory, day_of_year, sum(c), count(DISTINCT vin), sum(c) - count(*), min(alarm_time), max(alarm_time)
FROM a GROUP BY vehicle_factory, day_of_year
