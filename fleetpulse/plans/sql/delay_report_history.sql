WITH polls AS (
  SELECT strftime(unnest(generate_series(TIMESTAMP '2025-06-02 00:01:00', TIMESTAMP '2025-06-09 00:00:00', INTERVAL 1 MINUTE)),
                  '%Y-%m-%d %H:%M:%S') AS processTime),
leaves AS (
  SELECT strftime(poll_time, '%Y-%m-%d %H:%M:%S') AS processTime, vehicleFactory,
         string_agg(to_json(sourceType) || ':' || to_json({'ctime': strftime(ctime, '%Y-%m-%d %H:%M:%S'),
           'delayed': CAST(diffMinutes >= 30 AS INT), 'diffMinutes': diffMinutes, 'sourceType': sourceType,
           'vehicleFactory': vehicleFactory}), ',' ORDER BY sourceType) AS layers
  FROM poll_history WHERE vehicleFactory <> 'processTime' GROUP BY ALL),
members AS (
  SELECT processTime, vehicleFactory AS k, '{' || layers || '}' AS v FROM leaves
  UNION ALL SELECT processTime, 'processTime', to_json(processTime) FROM polls)
SELECT left(processTime, 10) AS day_of_year, processTime,
       '{' || string_agg(to_json(k) || ':' || v, ',' ORDER BY k) || '}' AS report
FROM members GROUP BY processTime
