WITH t AS (SELECT DISTINCT vehicleFactory, sourceType, ctime FROM layer_rows WHERE vehicleFactory IS NOT NULL),
x AS (SELECT *, lag(ctime) OVER (PARTITION BY vehicleFactory, sourceType ORDER BY ctime) AS prev FROM t)
SELECT vehicleFactory, sourceType, prev AS stall_start, ctime AS stall_end, date_sub('minute', prev, ctime) AS stall_minutes
FROM x WHERE prev IS NOT NULL AND epoch_us(ctime) - epoch_us(prev) >= 3600000000
