WITH b AS (
  SELECT DISTINCT vehicleFactory, CAST(make_timestamp(ctime_epoch * 1000000) AS DATE) AS day, vin FROM monitored_messages
  WHERE vin IS NOT NULL AND ctime_epoch >= 946684800 AND ctime_epoch < 4102444800),
o AS (SELECT DISTINCT vehicleFactory, day_of_year AS day, vin FROM ods_records WHERE vehicleFactory IS NOT NULL AND vin IS NOT NULL),
j AS (
  SELECT coalesce(b.vehicleFactory, o.vehicleFactory) AS f, coalesce(b.day, o.day) AS d,
         b.vin IS NOT NULL AS ib, o.vin IS NOT NULL AS io
  FROM b FULL JOIN o ON b.vehicleFactory = o.vehicleFactory AND b.day = o.day AND b.vin = o.vin)
SELECT f AS vehicleFactory, d AS day, count(*) FILTER (WHERE ib AND NOT io) AS bus_only,
       count(*) FILTER (WHERE io AND NOT ib) AS ods_only, count(*) FILTER (WHERE ib AND io) AS both
FROM j GROUP BY f, d
