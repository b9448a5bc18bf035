-- A time on a whole minute is seen by the poll of that minute, any other by the next one.
SELECT vehicleFactory, sourceType, day_of_year,
       time_bucket(INTERVAL 1 MINUTE, ctime + INTERVAL 59999999 MICROSECOND) AS seen_from, max(ctime) AS ctime
FROM layer_rows WHERE vehicleFactory IS NOT NULL
GROUP BY vehicleFactory, sourceType, day_of_year, time_bucket(INTERVAL 1 MINUTE, ctime + INTERVAL 59999999 MICROSECOND)
