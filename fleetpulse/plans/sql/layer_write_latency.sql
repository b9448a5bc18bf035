WITH x AS (
  SELECT sourceType, vehicleFactory, day_of_year,
         CAST(trunc((epoch_us(load_ts) - epoch_us(ctime)) / 1000000) AS BIGINT) AS latency_s
  FROM layer_rows WHERE sourceType IN ('ods', 'dwd') AND vehicleFactory IS NOT NULL),
r AS (
  SELECT *, row_number() OVER (PARTITION BY sourceType, vehicleFactory, day_of_year ORDER BY latency_s) AS rn,
         count(*) OVER (PARTITION BY sourceType, vehicleFactory, day_of_year) AS n
  FROM x)
SELECT sourceType, vehicleFactory, day_of_year, max(n) AS rows,
       max(latency_s) FILTER (WHERE rn = (50 * n + 99) // 100) AS p50_s,
       max(latency_s) FILTER (WHERE rn = (95 * n + 99) // 100) AS p95_s,
       max(latency_s) AS max_s, count(*) FILTER (WHERE latency_s < 0) AS negative
FROM r GROUP BY sourceType, vehicleFactory, day_of_year
