SELECT vehicleFactory, strftime(max(ctime), '%Y-%m-%d %H:%M:%S') AS ctime, sourceType,
       date_sub('minute', max(ctime), TIMESTAMP '2025-06-05 12:00:00') AS diffMinutes,
       CAST(date_sub('minute', max(ctime), TIMESTAMP '2025-06-05 12:00:00') >= 30 AS INTEGER) AS delayed
FROM layer_rows
WHERE day_of_year = DATE '2025-06-05' AND ctime <= TIMESTAMP '2025-06-05 12:00:00' AND vehicleFactory IS NOT NULL
GROUP BY vehicleFactory, sourceType
